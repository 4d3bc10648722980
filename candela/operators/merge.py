"""Keyed merges of candles into the stored table, expressed as set operations.

The loader writes candles in a sequence of steps (requests, batches, pages),
each an *upsert* (matched keys take the incoming values, new keys are added,
nothing is deleted) or an *append* (rows added as they are). Replaying the
steps one by one would cost one job per step. Instead, ``apply_write_log``
derives the final table from all steps at once, per key:

* let ``u`` be the last upsert of the key; with no upsert, the stored copies
  stay and every appended row is added;
* otherwise the key ends with ``n`` copies of the values written at ``u``
  plus the rows appended after ``u``, where ``n`` is the number of copies the
  key held just before ``u`` (stored copies plus earlier appends), or one when
  it held none.

Both are window aggregates over one hash partitioning by key, so the whole
log costs one shuffle however many steps it holds. The key includes
``open_time``, so a hot symbol does not make a hot key. Matching is plain
equality: a key with a null part never matches, so such a row forms a
window group of its own and is kept as an insert.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candela.functions.times import utc_date
from candela.operators.key_filter import split_by_keys
from candela.schema import APPEND, CANDLE_COLUMNS, KEY, UPSERT

_BASE = "base"


def _has_null_key() -> Column:
    return reduce(lambda a, b: a | b, [F.col(k).isNull() for k in KEY])


def with_open_date(candles: DataFrame) -> DataFrame:
    """The thirteen candle columns plus open_date, the UTC day of open_time."""
    return candles.select(*CANDLE_COLUMNS, utc_date(F.col("open_time")).alias("open_date"))


def apply_write_log(target: DataFrame, log: DataFrame, seq: str = "seq", mode: str = "mode") -> DataFrame:
    """The table after applying every step of ``log`` to ``target`` in
    ``seq`` order.

    ``target`` holds the thirteen candle columns (extra columns ignored).
    ``log`` holds the thirteen candle columns, an orderable ``seq`` column
    (all rows of one step share it; steps are applied in ascending order)
    and ``mode``, 'upsert' or 'append'. Within one upsert step a key must
    appear at most once. Returns the thirteen candle columns plus open_date.
    """
    seq_type = log.schema[seq].dataType
    base = target.select(
        *CANDLE_COLUMNS,
        F.lit(None).cast(seq_type).alias("_seq"),
        F.lit(_BASE).alias("_mode"),
    )
    steps = log.select(*CANDLE_COLUMNS, F.col(seq).alias("_seq"), F.col(mode).alias("_mode"))
    rows = base.unionByName(steps)

    # Plain equality never matches a key with a null part, so each such row
    # gets a window group of its own: its whole content joins the partition
    # key. Rows sharing such a group are identical, and each keeps one copy.
    alone = F.when(_has_null_key(), F.struct(*CANDLE_COLUMNS, "_seq", "_mode"))
    keyed = rows.withColumn("_alone", alone)

    by_key = Window.partitionBy(*KEY, "_alone")
    running = by_key.orderBy(F.col("_seq").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    is_upsert = F.col("_mode") == UPSERT
    is_append = F.col("_mode") == APPEND
    annotated = keyed.select(
        "*",
        F.max(F.when(is_upsert, F.col("_seq"))).over(by_key).alias("_last_upsert"),
        F.min(F.when(is_upsert, F.col("_seq"))).over(by_key).alias("_first_upsert"),
        F.min(F.when(is_append, F.col("_seq"))).over(by_key).alias("_first_append"),
        F.count_if(F.col("_mode") == _BASE).over(by_key).alias("_stored"),
        F.coalesce(F.sum(is_append.cast("int")).over(running), F.lit(0)).alias("_appends_before"),
    )
    no_upsert = F.col("_last_upsert").isNull()
    at_last_upsert = is_upsert & (F.col("_seq") == F.col("_last_upsert"))
    after_last_upsert = is_append & (F.col("_seq") > F.col("_last_upsert"))
    # an upsert of a key that has no row yet adds one, which later upserts replace like any other copy
    inserted = (F.col("_stored") == 0) & F.coalesce(F.col("_first_upsert") < F.col("_first_append"), F.lit(True))
    copies = (
        F.when(no_upsert | after_last_upsert, F.lit(1))
        .when(at_last_upsert, F.col("_stored") + F.col("_appends_before") + inserted.cast("int"))
        .otherwise(F.lit(0))
    )
    survivors = annotated.withColumn("_copies", copies).where(F.col("_copies") > 0)
    multiplied = survivors.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), F.col("_copies")))
    ).select(*CANDLE_COLUMNS)
    return with_open_date(multiplied)


# Values compared, in this order, to break a tie between rows of one key that
# arrived at the same instant in the same batch but differ: the row with more
# non-null values wins, then the row with the greater values.
TIEBREAK_COLUMNS = [c for c in CANDLE_COLUMNS if c not in KEY]


def _non_null_count() -> Column:
    return reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in TIEBREAK_COLUMNS])


def latest_per_key(rows: DataFrame, order: list[str], columns: list[str] | None = None) -> DataFrame:
    """One row per key (symbol, interval, open_time; nulls grouped together):
    the row with the greatest ``order`` struct, plus ``versions``, the number
    of rows that had the key. Rows still tied are ranked by TIEBREAK_COLUMNS,
    so the choice never depends on task order. A grouped max_by, so partial
    aggregation collapses repeats before the shuffle."""
    columns = columns or [c for c in rows.columns if c not in KEY]
    ranking = F.struct(*[F.col(c) for c in order], _non_null_count(), *[F.col(c) for c in TIEBREAK_COLUMNS])
    return rows.groupBy(*KEY).agg(
        F.max_by(F.struct(*columns), ranking).alias("_latest"),
        F.count(F.lit(1)).alias("versions"),
    ).select(*KEY, "versions", "_latest.*")


def merge_write_log(target: DataFrame, log: DataFrame) -> DataFrame:
    """``apply_write_log`` for a large ``target``: stored rows without a key in
    ``log`` pass by, so only the others are shuffled. ``log`` should be a written
    table, as it is read several times."""
    matched, others = split_by_keys(target.select(*CANDLE_COLUMNS), log.select(*KEY), KEY)
    return apply_write_log(matched, log).unionByName(with_open_date(others))


def merge_candles(target: DataFrame, source: DataFrame) -> DataFrame:
    """Merge ``source`` into ``target`` by key: every target row whose key is
    in the source takes all thirteen source values (nulls included), source
    rows with no match are added once, other target rows stay. ``source``
    must hold each key at most once. Returns the candle columns and
    open_date; merging the same source again changes nothing."""
    log = source.select(*CANDLE_COLUMNS, F.lit(0).alias("seq"), F.lit(UPSERT).alias("mode"))
    return merge_write_log(target, log)


def append_candles(target: DataFrame, source: DataFrame) -> DataFrame:
    """Every target row plus every source row, with open_date."""
    return with_open_date(target.select(*CANDLE_COLUMNS).unionByName(source.select(*CANDLE_COLUMNS)))


def _same(a: Column, b: Column) -> Column:
    """Equality where null equals null and NaN equals NaN (Spark's NaN = NaN)."""
    return a.eqNullSafe(b)


def merge_stats(target: DataFrame, source: DataFrame) -> DataFrame:
    """Count what merging ``source`` into ``target`` does: target rows
    updated (a value differs) or unchanged, source rows inserted, target
    rows kept, and the row count afterwards. ``source`` should be a written table.

    Target rows are counted in one pass; only those whose key is in the
    source are shuffled and compared, folded into distinct versions with
    copy counts first. Kept rows are all target rows minus matched ones."""
    # Only target rows with a source key can be updated or unchanged; the
    # rest are counted, not shuffled. Matched rows fold into distinct
    # versions with copy counts before they meet the source.
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in CANDLE_COLUMNS])
    s_null_key = reduce(lambda a, b: a | b, [F.col(f"s_{k}").isNull() for k in KEY])
    s_keys = s.where(~s_null_key)
    possible, _ = split_by_keys(target.select(*CANDLE_COLUMNS), source.select(*KEY), KEY)
    matched = possible.join(s_keys.select(*[F.col(f"s_{k}").alias(k) for k in KEY]), KEY, "left_semi")
    versions = matched.groupBy(*CANDLE_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    joined = versions.join(s_keys, [F.col(k) == F.col(f"s_{k}") for k in KEY])
    equal = reduce(lambda a, b: a & b, [_same(F.col(c), F.col(f"s_{c}")) for c in CANDLE_COLUMNS])
    zero = F.lit(0).cast("bigint")

    def parts(updated, unchanged, inserted, kept):
        return [updated.alias("u"), unchanged.alias("c"), inserted.alias("i"), kept.alias("k")]

    copies = F.col("_copies").cast("bigint")
    target_keys = possible.where(~_has_null_key()).select(*[F.col(k).alias(f"t_{k}") for k in KEY]).distinct()
    inserted = s_keys.join(target_keys, [F.col(f"s_{k}") == F.col(f"t_{k}") for k in KEY], "left_anti")
    contributions = joined.select(*parts(
        F.when(~equal, copies).otherwise(zero),
        F.when(equal, copies).otherwise(zero),
        zero,
        -copies,
    )).unionByName(
        target.select(*parts(zero, zero, zero, F.lit(1).cast("bigint")))
    ).unionByName(
        inserted.select(*parts(zero, zero, F.lit(1).cast("bigint"), zero))
    ).unionByName(
        s.where(s_null_key).select(*parts(zero, zero, F.lit(1).cast("bigint"), zero))
    )
    totals = contributions.agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in "ucik"])
    return totals.select(
        F.col("u").alias("updated_rows"),
        F.col("c").alias("unchanged_rows"),
        F.col("i").alias("inserted_rows"),
        F.col("k").alias("kept_rows"),
        (F.col("u") + F.col("c") + F.col("i") + F.col("k")).alias("total_after"),
    )
