"""The five candle quality checks, computed in one scan.

Every report here comes from one grouped aggregate: rows are first grouped by
``(group..., symbol, interval, open_time)`` (partial aggregation runs before
the shuffle, so a hot symbol or batch costs one row per key per task), then
the per-key counts are summed per group. The duplicate count needs the key
grouping anyway, so the four row checks ride along on the same pass.

Null semantics: a comparison with null is not a violation, but another true
comparison in the same OR still is. NaN sorts above every number and equals
itself, as in Spark.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.schema import KEY, REQUIRED_COLUMNS

# Columns the null check covers; interval and volume are left out on purpose.
CRITICAL_COLUMNS = ["open_time", "close_time", "symbol", "open", "high", "low", "close"]

# The checks in report order: ordinal, name, and the word its message carries.
CHECKS = [
    (1, "no_nulls_in_critical_columns", "null"),
    (2, "ohlc_consistency", "OHLC"),
    (3, "timestamps_ordered", "timestamp"),
    (4, "non_negative_volume", "volume"),
    (5, "no_duplicate_keys", "duplicate"),
]
CHECK_NAMES = [name for _, name, _ in CHECKS]

GATE_ERROR_PREFIX = "Data quality check failed:"


def ohlc_violation() -> Column:
    """High below open, close or low, or low above open or close."""
    h, lo, o, c = F.col("high"), F.col("low"), F.col("open"), F.col("close")
    return (h < o) | (h < c) | (h < lo) | (lo > o) | (lo > c)


def time_violation() -> Column:
    """open_time at or after close_time."""
    return F.col("open_time") >= F.col("close_time")


def volume_violation() -> Column:
    """Negative volume; zero, null and NaN pass."""
    return F.col("volume") < 0


def any_null(columns: list[str]) -> Column:
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in columns])


def has_critical_null() -> Column:
    return any_null(CRITICAL_COLUMNS)


def has_required_null() -> Column:
    return any_null(REQUIRED_COLUMNS)


def is_clean_row() -> Column:
    """No null in a critical column and no row rule broken."""
    bad = (
        has_critical_null()
        | F.coalesce(ohlc_violation(), F.lit(False))
        | F.coalesce(time_violation(), F.lit(False))
        | F.coalesce(volume_violation(), F.lit(False))
    )
    return ~bad


def check_totals(df: DataFrame, by: list[str] | None = None) -> DataFrame:
    """Counts behind every check, one row per ``by`` group (one row in all
    when ``by`` is empty): rows, nulls per critical column, the three row
    rules, distinct keys (nulls equal) and keys with at least one clean row.
    """
    by = list(by or [])
    per_key = df.groupBy(*by, *KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in CRITICAL_COLUMNS],
        F.count_if(ohlc_violation()).alias("_ohlc"),
        F.count_if(time_violation()).alias("_time"),
        F.count_if(volume_violation()).alias("_volume"),
        F.max(is_clean_row().cast("int")).alias("_clean"),
    )
    sums = [F.coalesce(F.sum(f"_null_{c}"), F.lit(0)).cast("bigint").alias(f"null_{c}") for c in CRITICAL_COLUMNS]
    return per_key.groupBy(*by).agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("total_rows"),
        *sums,
        F.coalesce(F.sum("_ohlc"), F.lit(0)).cast("bigint").alias("ohlc_violations"),
        F.coalesce(F.sum("_time"), F.lit(0)).cast("bigint").alias("time_violations"),
        F.coalesce(F.sum("_volume"), F.lit(0)).cast("bigint").alias("volume_violations"),
        F.count(F.lit(1)).cast("bigint").alias("distinct_keys"),
        F.coalesce(F.sum("_clean"), F.lit(0)).cast("bigint").alias("clean_keys"),
    )


def _violation_columns() -> list[Column]:
    nulls = sum((F.col(f"null_{c}") for c in CRITICAL_COLUMNS), F.lit(0))
    return [
        nulls.cast("bigint"),
        F.col("ohlc_violations"),
        F.col("time_violations"),
        F.col("volume_violations"),
        (F.col("total_rows") - F.col("distinct_keys")).cast("bigint"),
    ]


def _message(ordinal: int, violations: Column) -> Column:
    texts = {
        1: "%d required values are null",
        2: "%d candles have OHLC prices outside their own high and low",
        3: "%d candles have a closing timestamp that is not after the opening one",
        4: "%d candles have a volume below zero",
        5: "%d surplus candles duplicate a series and opening time",
    }
    return F.when(violations > 0, F.format_string(texts[ordinal], violations))


def report_rows(totals: DataFrame, by: list[str], with_message: bool) -> DataFrame:
    structs = []
    for (ordinal, name, _), v in zip(CHECKS, _violation_columns()):
        fields = [
            F.lit(ordinal).alias("ordinal"),
            F.lit(name).alias("check_name"),
            v.alias("violations"),
            (v == 0).alias("passed"),
        ]
        if with_message:
            fields.append(_message(ordinal, v).alias("message"))
        structs.append(F.struct(*fields))
    return totals.select(*by, F.inline(F.array(*structs)))


def quality_report(candles: DataFrame) -> DataFrame:
    """Five rows, ordinal 1 to 5, one per check over all rows: check_name,
    violations, passed (no violation) and a message naming the count (null
    when passed). Nothing is raised."""
    return report_rows(check_totals(candles), [], True)


def quality_report_by(candles: DataFrame, by: list[str]) -> DataFrame:
    """The five checks for every ``by`` group, duplicates counted within it."""
    return report_rows(check_totals(candles, by), by, False)


def first_failed_check(totals: DataFrame) -> Column:
    """Name of the lowest-ordinal failing check in a totals row, or null."""
    out = None
    for (ordinal, name, _), v in zip(CHECKS, _violation_columns()):
        out = F.when(v > 0, F.lit(name)) if out is None else out.when(v > 0, F.lit(name))
    return out


def quality_summary(candles: DataFrame) -> DataFrame:
    """Overall verdict: total_rows; failed_rows = total minus keys with at
    least one clean row (so each bad or surplus row counts once); pass_rate
    (0.0 on empty input); passed when all five checks pass."""
    totals = check_totals(candles)
    failed = (F.col("total_rows") - F.col("clean_keys")).cast("bigint")
    return totals.select(
        F.col("total_rows"),
        failed.alias("failed_rows"),
        F.coalesce(F.try_divide(F.col("total_rows") - failed, F.col("total_rows")), F.lit(0.0))
        .cast("double")
        .alias("pass_rate"),
        first_failed_check(totals).isNull().alias("passed"),
    )


def gate_by(candles: DataFrame, by: list[str]) -> DataFrame:
    """Judge every ``by`` group whole on the five checks: rows, passed and
    failed_check (the lowest failing ordinal, null when passed)."""
    totals = check_totals(candles, by)
    return totals.select(
        *by,
        F.col("total_rows").alias("rows"),
        first_failed_check(totals).isNull().alias("passed"),
        first_failed_check(totals).alias("failed_check"),
    )


def quality_gate(batches: DataFrame) -> DataFrame:
    """Pass or refuse every batch_id whole: one row per batch with rows,
    passed and failed_check."""
    return gate_by(batches, ["batch_id"])


def passing_rows(batches: DataFrame, verdicts: DataFrame | None = None, by: str = "batch_id") -> DataFrame:
    """The rows of groups that pass the gate, unchanged.

    A left-semi join on the group id; the verdict table has one row per
    group, so Spark may broadcast it when its measured size is small."""
    verdicts = verdicts if verdicts is not None else gate_by(batches, [by])
    return batches.join(verdicts.where(F.col("passed")).select(by), by, "left_semi")


def raise_on_failure(report_rows: list) -> None:
    """Raise ValueError for the lowest-ordinal failing check of a collected
    quality_report (five small rows)."""
    for row in sorted(report_rows, key=lambda r: r["ordinal"]):
        if not row["passed"]:
            raise ValueError(f"{GATE_ERROR_PREFIX} {row['message'] or row['check_name']}")


def gate_or_raise(candles: DataFrame) -> DataFrame:
    """Refuse a whole batch before any write: run the five checks in one
    action and raise on the first failure; return the candles unchanged."""
    raise_on_failure(quality_report(candles).collect())
    return candles


def check_nulls(candles: DataFrame) -> DataFrame:
    """One row per critical column with its null count (NaN is not null)."""
    totals = candles.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in CRITICAL_COLUMNS])
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_count")) for c in CRITICAL_COLUMNS]
    return totals.select(F.inline(F.array(*pairs)))


def _row_check(candles: DataFrame, name: str, violation: Column) -> DataFrame:
    """One count over all rows; each task sends one row, and keys aren't shuffled."""
    return candles.agg(F.count_if(violation).alias("violations")).select(F.lit(name).alias("check_name"), "violations")


def check_ohlc(candles: DataFrame) -> DataFrame:
    return _row_check(candles, "ohlc_consistency", ohlc_violation())


def check_time_order(candles: DataFrame) -> DataFrame:
    return _row_check(candles, "timestamps_ordered", time_violation())


def check_volume(candles: DataFrame) -> DataFrame:
    return _row_check(candles, "non_negative_volume", volume_violation())


def check_duplicates(candles: DataFrame) -> DataFrame:
    return quality_report(candles).where(F.col("ordinal") == 5).select("check_name", "violations")


def quality_report_by_series(candles: DataFrame) -> DataFrame:
    """Row checks and surplus rows per (symbol, interval); null forms its own
    group and a null open_time counts as one value."""
    per_key = candles.groupBy(*KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if(has_critical_null()).alias("_nulls"),
        F.count_if(ohlc_violation()).alias("_ohlc"),
        F.count_if(time_violation()).alias("_time"),
        F.count_if(volume_violation()).alias("_volume"),
    )
    return per_key.groupBy("symbol", "interval").agg(
        F.sum("_rows").cast("bigint").alias("rows"),
        F.sum("_nulls").cast("bigint").alias("null_rows"),
        F.sum("_ohlc").cast("bigint").alias("ohlc_violations"),
        F.sum("_time").cast("bigint").alias("time_violations"),
        F.sum("_volume").cast("bigint").alias("negative_volume"),
        (F.sum("_rows") - F.count(F.lit(1))).cast("bigint").alias("surplus_rows"),
    )
