"""UTC time helpers that do not depend on the session time zone.

Spark's ``to_date`` and ``year`` on a timestamp follow the session zone, so the
calendar day of a candle is computed from epoch milliseconds instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from candela.functions.intervals import DAY_MS


def epoch_ms(ts: Column) -> Column:
    """Whole epoch milliseconds of a timestamp, never through fractional seconds."""
    return F.unix_millis(ts)


def utc_date(ts: Column) -> Column:
    """The UTC calendar day of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_millis(ts) / F.lit(DAY_MS)).cast("int"))


def utc_date_of_ms(ms: Column) -> Column:
    """The UTC calendar day of an epoch-millisecond value."""
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def day_start_ms(d: Column) -> Column:
    """00:00:00.000 UTC of a date, in epoch milliseconds."""
    return F.unix_date(d).cast("bigint") * F.lit(DAY_MS)


def epoch_ms_to_timestamp(df: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Convert integer epoch-millisecond columns to UTC timestamps.

    ``columns`` maps each source column to its output name. A column that
    is already a timestamp passes through unchanged, one without a time zone
    is taken as UTC; nulls stay null.
    """
    types = dict(df.dtypes)
    out = df
    for source, target in columns.items():
        if isinstance(df.schema[source].dataType, T.TimestampType):
            value = F.col(source)
        elif types[source] in ("timestamp_ntz",):
            c = F.col(source)
            value = F.make_timestamp(F.year(c), F.month(c), F.day(c), F.hour(c), F.minute(c), F.extract(F.lit("SECOND"), c), F.lit("UTC"))
        else:
            value = F.timestamp_millis(F.col(source).cast("bigint"))
        out = out.withColumn(target, value)
    return out


def with_calendar_columns(candles: DataFrame) -> DataFrame:
    """Add ``year``, ``month``, ``day`` and the partition day ``open_date``,
    all from the UTC day of ``open_time``. A stored ``open_date`` is replaced."""
    d = utc_date(F.col("open_time"))
    base = candles.drop("open_date", "year", "month", "day")
    return base.select(
        "*",
        F.year(d).alias("year"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day"),
        d.alias("open_date"),
    )
