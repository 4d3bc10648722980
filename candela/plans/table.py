"""Jobs that read, merge into and rewrite the candle table.

Jobs whose result is "the table afterwards" work on a branch of the stored
snapshot under the session's checkpoint folder: they write the partitions that
change and return the table read back.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from candela.functions.times import epoch_ms, with_calendar_columns as add_calendar
from candela.operators import merge as M
from candela.operators import quality as Q
from candela.operators.key_filter import split_by_keys
from candela.plans.workspace import Workspace
from candela.schema import (
    CANDLE_COLUMNS,
    KEY,
    OPTIONAL_COLUMNS,
    PARTITION_COLUMNS,
    PRICE_COLUMNS,
    REQUIRED_COLUMNS,
    TABLE_COLUMNS,
    UPSERT,
)
from candela.sinks.table import CandleTable, select_candles, summarize_partitions
from candela.sources.tables import read_batches, read_stored

# The symbol that carries the most candles in the landing data; scans read it
# together with one other symbol.
HOT_SYMBOL = "VELDRAUSDT"


def seed_table(spark: SparkSession, folder: str, ws: Workspace) -> CandleTable:
    """A new candle table under the workspace that starts as the stored
    snapshot. The snapshot stays where it is; only what is written is copied."""
    return CandleTable(spark, ws.path("table"), base=read_stored(spark, folder)).ensure()


def conform_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming rows projected to the thirteen table columns; rows with a
    null required column are written to the run's ``rejected`` table with
    batch_id and the first null required column."""
    batches = read_batches(spark, folder)
    first_null = reduce(
        lambda acc, c: acc.when(F.col(c).isNull(), F.lit(c)),
        REQUIRED_COLUMNS[1:],
        F.when(F.col(REQUIRED_COLUMNS[0]).isNull(), F.lit(REQUIRED_COLUMNS[0])),
    )
    tagged = batches.withColumn("null_column", first_null)
    ws = Workspace(spark, "conform_candles")
    ws.land(tagged.where(F.col("null_column").isNotNull()).select("batch_id", "null_column"), "rejected")
    return conform(tagged.where(F.col("null_column").isNull()))


def conform(df: DataFrame) -> DataFrame:
    """The thirteen candle columns in table order with table types."""
    from candela.schema import CANDLE_FIELDS

    return df.select(*[F.col(n).cast(t).alias(n) for n, t in CANDLE_FIELDS])


def with_calendar_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Stored candles with year, month, day and open_date of the UTC day."""
    return add_calendar(read_stored(spark, folder).select(*CANDLE_COLUMNS))


def preview_candles(spark: SparkSession, folder: str, n: int = 5, symbol: str | None = None) -> DataFrame:
    """The first ``n`` stored candles by open time, symbol, interval, close
    and volume, numbered by rank. A top-k: each task keeps its best ``n``,
    so only ``n`` rows per task reach the final merge."""
    stored = read_stored(spark, folder)
    if symbol is not None:
        stored = stored.where(F.col("symbol") == F.lit(symbol))
    return preview(stored, n)


def preview(candles: DataFrame, n: int = 5) -> DataFrame:
    order = ["open_time", "symbol", "interval", "close", "volume"]
    top = candles.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", "symbol", "interval", "open_time", "open", "high", "low", "close", "volume")


def earliest_candle_per_symbol(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored symbol, its first candle by open_time, interval, close and
    volume (a grouped min over a struct; partial aggregation per task)."""
    first = read_stored(spark, folder).groupBy("symbol").agg(
        F.min(F.struct("open_time", "interval", "close", "volume", "open", "high", "low")).alias("_f")
    )
    return first.select(
        "symbol",
        "_f.interval",
        "_f.open_time",
        "_f.open",
        "_f.high",
        "_f.low",
        "_f.close",
        "_f.volume",
    )


def series_cursor_of(candles: DataFrame) -> DataFrame:
    return candles.groupBy("symbol", "interval").agg(
        F.count(F.lit(1)).alias("candles"),
        F.max("open_time").alias("last_open_time"),
        (F.max(epoch_ms(F.col("close_time"))) + F.lit(1)).alias("next_start_ms"),
    )


def series_cursor(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored series: candles, last open time and the next fetch start
    (latest close_time in epoch ms plus one)."""
    return series_cursor_of(read_stored(spark, folder))


def scan_candles(
    spark: SparkSession,
    folder: str,
    symbols: list[str] | None = None,
    start: dt.datetime = dt.datetime(2024, 10, 1, tzinfo=dt.timezone.utc),
    end: dt.datetime = dt.datetime(2025, 3, 31, 23, 59, 59, 999000, tzinfo=dt.timezone.utc),
) -> DataFrame:
    """Stored candles of chosen symbols within [start, end]; symbols and times
    are filtered where the files are read. By default the hot symbol and the
    alphabetically first other stored symbol."""
    stored = read_stored(spark, folder)
    if symbols is None:
        other = stored.where(F.col("symbol") != HOT_SYMBOL).agg(F.min("symbol")).first()[0]
        symbols = [HOT_SYMBOL] + ([other] if other is not None else [])
    return select_candles(M.with_open_date(stored), symbols=symbols, start=start, end=end)


def list_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The (open_date, symbol) partitions of the stored candles with row,
    interval and file counts."""
    return summarize_partitions(M.with_open_date(read_stored(spark, folder)))


def passing_source(batches: DataFrame) -> DataFrame:
    """Rows of passing batches, one per key: the latest ingested_at (ties:
    highest batch_id)."""
    passing = Q.passing_rows(batches)
    keep = ["batch_id", "ingested_at"] + [c for c in CANDLE_COLUMNS if c not in KEY]
    latest = M.latest_per_key(passing, ["ingested_at", "batch_id"], keep)
    return latest.select(*CANDLE_COLUMNS)


def merge_candles(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table after merging the passing incoming candles by key."""
    source = Workspace(spark, "merge_candles").land(passing_source(read_batches(spark, folder)), "source")
    return M.merge_candles(read_stored(spark, folder), source)


def merge_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Rows updated, unchanged, inserted and kept by that merge."""
    source = Workspace(spark, "merge_stats").land(passing_source(read_batches(spark, folder)), "source")
    return M.merge_stats(read_stored(spark, folder), source)


def daily_symbol_summary(spark: SparkSession, folder: str) -> DataFrame:
    """After the merge: candles and volume totals per symbol, interval and
    UTC day."""
    merged = merge_candles(spark, folder)
    return merged.groupBy("symbol", "interval", "open_date").agg(
        F.count(F.lit(1)).alias("candles"),
        F.sum("volume").alias("total_volume"),
        F.sum("quote_asset_volume").alias("total_quote_volume"),
    )


def upsert_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the passing incoming candles into a table that starts as the
    stored snapshot, rewriting only touched partitions; returns rows_in and
    partitions_touched."""
    ws = Workspace(spark, "upsert_candles")
    table = seed_table(spark, folder, ws)
    result = table.upsert(passing_source(read_batches(spark, folder)), ws)
    return spark.createDataFrame(
        [(result.rows_in, result.partitions_touched)], "rows_in bigint, partitions_touched bigint"
    )


def append_candles(spark: SparkSession, folder: str) -> DataFrame:
    """Append every row of the passing batches to a table that starts as the
    stored snapshot, and return the table afterwards."""
    ws = Workspace(spark, "append_candles")
    table = seed_table(spark, folder, ws)
    source = Q.passing_rows(read_batches(spark, folder)).select(*CANDLE_COLUMNS)
    table.append(source)
    return table.read()


def latest_version_of(batches: DataFrame) -> DataFrame:
    keyed = batches.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in KEY]))
    keep = ["batch_id", "ingested_at"] + [c for c in CANDLE_COLUMNS if c not in KEY]
    latest = M.latest_per_key(keyed, ["ingested_at", "batch_id"], keep)
    return latest.select("batch_id", "ingested_at", "versions", *CANDLE_COLUMNS)


def latest_version_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per incoming key: its latest arrival and how many rows had it."""
    return latest_version_of(read_batches(spark, folder))


def candle_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version that a candle has had and when it held, so that the table
    can be read as it stood at any moment: ``valid_from <= moment < valid_to``,
    where null means from the start or until now. The stored row comes first,
    then the rows of passing batches as they arrived; a repeat of the version
    just before it is left out. Written as the run's ``history`` table."""
    stored = M.latest_per_key(read_stored(spark, folder), ["volume"], [c for c in CANDLE_COLUMNS if c not in KEY])
    arrived = Q.passing_rows(read_batches(spark, folder)).withColumnRenamed("ingested_at", "valid_from")
    held = arrived.select("valid_from", "batch_id", *CANDLE_COLUMNS).unionByName(
        stored.drop("versions"), allowMissingColumns=True).where(F.col("interval").isNotNull())
    in_order = Window.partitionBy(*KEY).orderBy(F.col("valid_from").asc_nulls_first(), "batch_id")
    content = F.struct(*CANDLE_COLUMNS)
    changed = held.withColumn("_repeat", content.eqNullSafe(F.lag(content).over(in_order))).where("not _repeat")
    history = changed.select(
        F.row_number().over(in_order).alias("version"), "valid_from",
        F.lead("valid_from").over(in_order).alias("valid_to"), *CANDLE_COLUMNS)
    return Workspace(spark, "candle_version_history").land(history, "history")


_COMPARED = [c for c in CANDLE_COLUMNS if c not in KEY]


def correction_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Stored candles whose latest incoming version differs, with the
    changed columns and the volume change. Exact stored copies count once."""
    incoming = latest_version_of(read_batches(spark, folder)).select(
        *KEY, *[F.col(c).alias(f"in_{c}") for c in _COMPARED]
    )
    # Only stored rows with an incoming key can differ; cut the stored side
    # to those keys before folding exact copies.
    stored = read_stored(spark, folder).select(*CANDLE_COLUMNS).join(
        incoming.select(*KEY), KEY, "left_semi"
    ).distinct()
    joined = stored.join(incoming, KEY, "inner")
    changed = F.array_compact(
        F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"in_{c}")), F.lit(c)) for c in _COMPARED])
    )
    return joined.withColumn("changed_columns", changed).where(F.size("changed_columns") > 0).select(
        *KEY[:2],
        "open_time",
        F.col("volume").alias("stored_volume"),
        F.col("in_volume").alias("incoming_volume"),
        (F.col("in_volume") - F.col("volume")).alias("volume_delta"),
        "changed_columns",
    )


def _nonnull_optional() -> Column:
    return reduce(lambda a, b: a + b, [F.col(c).isNotNull().cast("int") for c in OPTIONAL_COLUMNS])


def repair_stored_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """The stored table with one row per key: among copies, the largest
    volume wins (an unfinished candle was fetched with less), then the most
    non-null optional columns. Only partitions that held copies are
    rewritten."""
    ws = Workspace(spark, "repair_stored_duplicates")
    table = seed_table(spark, folder, ws)
    stored = table.read()
    per_key = stored.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_n"),
        F.max_by(
            F.struct(*[c for c in TABLE_COLUMNS if c not in KEY]),
            F.struct(F.col("volume"), _nonnull_optional()),
        ).alias("_best"),
    )
    copied = per_key.where(F.col("_n") > 1).select(*KEY, "_best.*").select(*TABLE_COLUMNS)
    partitions = ws.land(copied.select(*PARTITION_COLUMNS).distinct(), "partitions")
    keys_with_copies = ws.land(copied, "kept")
    if partitions.count() > 0:
        affected = table.rows_of(partitions)
        rest = affected.join(keys_with_copies.select(*KEY), KEY, "left_anti")
        table.replace_partitions(rest.unionByName(keys_with_copies), ws)
    return table.read()


def _row_drop_reason() -> Column:
    nan = reduce(lambda a, b: a | b, [F.isnan(F.col(c)) for c in PRICE_COLUMNS + ["volume"]])
    return (
        F.when(Q.has_required_null(), F.lit("null"))
        .when(F.coalesce(nan, F.lit(False)), F.lit("nan"))
        .when(F.coalesce(Q.ohlc_violation(), F.lit(False)), F.lit("ohlc"))
        .when(F.coalesce(Q.time_violation(), F.lit(False)), F.lit("time_order"))
        .when(F.coalesce(Q.volume_violation(), F.lit(False)), F.lit("negative_volume"))
    )


def apply_late_corrections(spark: SparkSession, folder: str) -> DataFrame:
    """Bring the table up to date from all batches at row level: rows that
    break a row rule are quarantined with their reason; among the rest the
    latest arrival per key replaces every stored copy or is added. Only
    partitions whose content changes are rewritten."""
    ws = Workspace(spark, "apply_late_corrections")
    table = seed_table(spark, folder, ws)
    tagged = read_batches(spark, folder).withColumn("reason", _row_drop_reason())
    ws.land(tagged.where(F.col("reason").isNotNull()), "quarantine")
    kept = tagged.where(F.col("reason").isNull())
    keep = ["batch_id", "ingested_at"] + [c for c in CANDLE_COLUMNS if c not in KEY]
    winners = M.latest_per_key(kept, ["ingested_at", "batch_id"], keep).select(*CANDLE_COLUMNS)
    changes = changed_candles(table, ws.land(winners, "winners"), ws)
    log = changes.withColumn("seq", F.lit(0)).withColumn("mode", F.lit(UPSERT))
    table.apply(ws.land(log, "log"), ws)
    return table.read()


def changed_candles(table: CandleTable, candles: DataFrame, ws: Workspace) -> DataFrame:
    """Those ``candles`` (a written table, one per key) that differ from a stored
    copy of their key or have none. Upserting the others would change nothing, so
    their partitions can be left alone. Only the candles' partitions are read."""
    touched = ws.land(M.with_open_date(candles).select(*PARTITION_COLUMNS).distinct(), "compared-partitions")
    stored, _ = split_by_keys(table.rows_of(touched).select(*CANDLE_COLUMNS), candles.select(*KEY), KEY)
    same = reduce(lambda a, b: a & b, [F.col(f"w.{c}").eqNullSafe(F.col(f"s.{c}")) for c in _COMPARED])
    matches = candles.alias("w").join(stored.distinct().alias("s"), KEY, "left").groupBy(*KEY).agg(
        F.bool_and(F.coalesce(same, F.lit(False))).alias("_unchanged")
    )
    return candles.join(matches.where(~F.col("_unchanged")).select(*KEY), KEY, "left_semi").select(*CANDLE_COLUMNS)


def load_candle_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the incoming batches in arrival order: each batch is gated whole
    on the five checks; refused batches go to the run's ``quarantine`` table
    with their quality report; passing batches are upserted, a later batch
    winning for a key. The writes are applied as one write log."""
    ws = Workspace(spark, "load_candle_batches")
    table = seed_table(spark, folder, ws)
    batches = read_batches(spark, folder)
    verdicts = ws.land(gate_with_arrival(batches), "verdicts")
    refused = batches.join(verdicts.where(~F.col("passed")).select("batch_id"), "batch_id", "left_semi")
    ws.land(Q.quality_report_by(refused, ["batch_id"]), "quarantine_report")
    ws.land(refused, "quarantine")
    table.apply(ws.land(batch_log(batches, verdicts), "log"), ws)
    return table.read()


def gate_with_arrival(batches: DataFrame) -> DataFrame:
    """quality_gate per batch plus ``arrived_at``, the batch's first
    ingested_at. One row per batch."""
    arrivals = batches.groupBy("batch_id").agg(F.min("ingested_at").alias("arrived_at"))
    return Q.quality_gate(batches).join(arrivals, "batch_id")


def batch_log(batches: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Rows of passing batches as upsert steps ordered by arrival (the
    batch's first ingested_at, then batch_id). ``verdicts`` comes from
    gate_with_arrival; it has one row per batch, so Spark broadcasts it
    when its landed size is small."""
    passing = verdicts.where(F.col("passed")).select("batch_id", "arrived_at")
    return batches.join(passing, "batch_id").select(
        *CANDLE_COLUMNS, F.struct(F.col("arrived_at").alias("at"), F.col("batch_id").alias("id")).alias("seq"), F.lit(UPSERT).alias("mode"))
