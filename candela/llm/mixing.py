"""Mixing sources to target weights by Pfair scheduling.

Documents of a source form blocks, and each slot of the order takes one block. The
target gives every source a share of each slot by its weight; when a source has run
out, the others go on in the ratio of their weights. Block j (from 0) of a source is
released in the slot in which the source's target passes j, and due by the slot in
which it reaches j + 1. Each slot goes to the released block that is due first, which
keeps every source within less than one block of its target after every slot.

Release and due slots follow from the sizes and weights alone, in whole numbers, so no
error adds up. What is scheduled at a slot depends only on the blocks whose windows are
open there, so stretches of slots are worked out apart from each other: each
starts early enough that every window open at its first slot is seen from its beginning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.common import number_rows
from candela.plans.workspace import Workspace


def _with(value: Column, body) -> Column:
    """``body(value)`` with the value computed once."""
    return F.transform(F.array(value), body)[0]


def _div(a: Column, b: Column) -> Column:
    return F.call_function("div", a, b)


def _long(value: int) -> Column:
    return F.lit(value).cast("bigint")


def _sum(values: Column) -> Column:
    return F.aggregate(values, _long(0), lambda s, x: s + x)


def _reached(source: Column, number: Column) -> Column:
    """The time at which the source's target reaches ``number`` blocks, times its weight."""
    return _sum(F.transform("all", lambda x: F.least(x["blocks"] * source["weight"], number * x["weight"])))


def _released(source: Column, number: Column) -> Column:
    return _div(_reached(source, number), source["weight"])


def _due(source: Column, number: Column) -> Column:
    return _div(_reached(source, number + 1) + source["weight"] - 1, source["weight"])


def _targets(slot: Column) -> Column:
    """Each source's whole blocks in the target before ``slot``."""
    over = lambda x: x["end"] <= slot * x["weight"]
    gone = _sum(F.transform("all", lambda x: F.when(over(x), x["blocks"]).otherwise(_long(0))))
    weight = _sum(F.transform("all", lambda x: F.when(over(x), _long(0)).otherwise(x["weight"])))
    return _with(F.struct(gone.alias("gone"), weight.alias("weight")), lambda rest: F.transform("all", lambda x: F.when(
        over(x), x["blocks"]).otherwise(_div(x["weight"] * (slot - rest["gone"]), rest["weight"]))))


def _job(source: Column, number: Column) -> Column:
    return F.struct(number.alias("number"), _released(source, number).alias("released"), _due(source, number).alias("due"))


def _slots(cycle: int) -> Column:
    """The blocks in slots first to end - 1, in arrays of up to ``cycle``, scheduled from the state ``done`` before slot ``start``."""
    taken = "array<struct<source:int,number:bigint>>"

    def step(state: Column, count: Column) -> Column:
        now = F.greatest(count, F.col("start") - 1)
        ready = F.transform(state["next"], lambda job, i: F.when(
            (job["number"] < F.get("all", i)["blocks"]) & (job["released"] <= now), F.struct(job["due"].alias("due"), i.alias("source"), job["number"].alias("number"))))
        return _with(F.array_min(ready), lambda best: F.struct(
            F.transform(state["next"], lambda job, i: F.when(i == best["source"], _job(F.get("all", i), job["number"] + 1)).otherwise(job)).alias("next"),
            F.when(count < F.col("first"), state["slots"]).otherwise(
                F.array_append(state["slots"], F.struct(best["source"].alias("source"), best["number"].alias("number")))).alias("slots")))

    def part(state: Column, count: Column) -> Column:
        begin = F.struct(state["next"].alias("next"), F.array().cast(taken).alias("slots"))
        counts = F.sequence(count, F.least(count + cycle, F.col("end")) - 1)
        return _with(F.aggregate(counts, begin, step), lambda after: F.struct(
            after["next"].alias("next"), F.array_append(state["parts"], after["slots"]).alias("parts")))

    start = F.struct(F.transform("done", lambda n, i: _job(F.get("all", i), n)).alias("next"), F.array().cast(f"array<{taken}>").alias("parts"))
    return F.aggregate(F.sequence(_sum(F.col("done")), F.col("end") - 1, _long(cycle)), start, part)["parts"]


def schedule(sizes: DataFrame, cycle: int, block: int) -> DataFrame:
    """(source, number, slot) of every block. ``sizes``: source, n (documents), weight.

    A stretch has ``cycle`` slots, or as many as the longest window, so the
    slots that are worked out twice are never more than the slots themselves.
    """
    sources = sizes.agg(F.array_sort(F.collect_list(F.struct(
        "source", F.ceil(F.col("n") / block).alias("blocks"), F.col("weight").cast("double").alias("weight")))).alias("all")).where("size(all) > 0")
    sources = sources.withColumn("total", _sum(F.transform("all", lambda x: x["blocks"])))
    # whole weights, as fine as products with the number of blocks allow
    scale = F.least(F.lit(1e12), F.lit(4e18) / F.col("total")) / F.aggregate("all", F.lit(0.0), lambda s, x: s + x["weight"])
    sources = sources.withColumn("scale", F.when(scale >= 1, F.floor(scale).cast("double")).otherwise(scale))
    sources = sources.withColumn("all", F.transform("all", lambda x: F.struct(
        x["source"].alias("source"), x["blocks"].alias("blocks"), F.greatest(_long(1), F.round(x["weight"] * F.col("scale")).cast("bigint")).alias("weight"))))
    sources = sources.withColumn("all", F.transform("all", lambda x: F.struct(
        x["source"].alias("source"), x["blocks"].alias("blocks"), x["weight"].alias("weight"), _reached(x, x["blocks"]).alias("end"))))
    length = F.greatest(_long(cycle), F.array_max(F.transform("all", lambda x: _due(x, _long(0)))))
    stretches = sources.withColumn("length", length).withColumn("first", F.explode(F.sequence(_long(0), F.col("total") - 1, F.col("length"))))
    stretches = stretches.repartition(int(sizes.sparkSession.conf.get("spark.sql.shuffle.partitions")), "first").withColumn("end", F.least("total", F.col("first") + F.col("length")))
    opened = F.zip_with("all", _targets(F.col("first")), lambda x, n: F.when(n < x["blocks"], _released(x, n)))
    stretches = stretches.withColumn("start", F.least(F.col("first"), F.array_min(opened))).withColumn("done", _targets(F.col("start")))
    parts = stretches.select("all", "first", F.posexplode(F.flatten(_slots(cycle))).alias("at", "block"))
    return parts.select(F.get("all", F.col("block.source"))["source"].alias("source"), F.col("block.number").alias("number"), (F.col("first") + F.col("at")).alias("slot"))


def mix_sources(documents: DataFrame, weights: DataFrame | None = None, tempering: float = 0.5, cycle: int = 1000, block: int = 8) -> DataFrame:
    """``documents`` with ``block`` and ``place``: read in this order, they hold the
    sources in their target weights. Every row comes exactly once.

    ``weights`` (source, weight) may list any positive numbers; sources that it
    leaves out, and all without it, weigh as their size to the power of
    ``tempering``, so small sources come more often than their size. ``cycle`` is how many
    slots are scheduled at once; the order doesn't depend on it. Rows without a source form one of their
    own. Within a source documents are shuffled by a hash of doc_id. Existing
    columns named block or place are replaced.
    """
    rows = documents.drop("block", "place")
    sizes = rows.groupBy("source").agg(F.count(F.lit(1)).alias("n"))
    own = F.pow("n", F.lit(tempering))
    if weights is None:
        sizes = sizes.withColumn("weight", own)
    else:
        given = weights.groupBy(F.col("source").alias("_source")).agg(F.sum("weight").alias("weight"))
        sizes = sizes.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").withColumn("weight", F.coalesce("weight", own))
    slots = Workspace(documents.sparkSession, "mixing").land(schedule(sizes, cycle, block), "slots").select(
        F.col("source").alias("_of"), F.col("number").alias("_turn"), F.col("slot").alias("_slot"))
    numbered = number_rows(rows, ["source"], [F.xxhash64("doc_id"), F.col("doc_id")], "_number")
    here = F.col("source").eqNullSafe(F.col("_of")) & (F.floor(F.col("_number") / block) == F.col("_turn"))
    return numbered.join(slots, here).select(*rows.columns, F.col("_slot").alias("block"), (F.col("_number") % block).alias("place"))
