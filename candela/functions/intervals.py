"""Interval labels and the time grid each one defines, as Spark column expressions.

Intervals are case-sensitive labels, not Spark interval types: ``1m`` is a
minute and ``1M`` a calendar month. Every function here builds a JVM-side
expression, so grid arithmetic stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The sixteen kline interval labels the exchange accepts, in its own order.
INTERVALS = [
    "1s",
    "1m", "3m", "5m", "15m", "30m",
    "1h", "2h", "4h", "6h", "8h", "12h",
    "1d", "3d",
    "1w",
    "1M",
]

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS

# Width in milliseconds of every interval with a fixed length.
FIXED_WIDTH_MS = {
    "1s": SECOND_MS,
    "1m": MINUTE_MS,
    "3m": 3 * MINUTE_MS,
    "5m": 5 * MINUTE_MS,
    "15m": 15 * MINUTE_MS,
    "30m": 30 * MINUTE_MS,
    "1h": HOUR_MS,
    "2h": 2 * HOUR_MS,
    "4h": 4 * HOUR_MS,
    "6h": 6 * HOUR_MS,
    "8h": 8 * HOUR_MS,
    "12h": 12 * HOUR_MS,
    "1d": DAY_MS,
    "3d": 3 * DAY_MS,
    "1w": WEEK_MS,
}

MONTH = "1M"
WEEK = "1w"

# Page planning counts a month as its shortest possible length, so a page of
# batch_size months never holds more than batch_size candles.
PLANNING_MONTH_MS = 28 * DAY_MS

# Weekly candles open on Mondays; 1970-01-05 was the first Monday of the epoch.
WEEK_ORIGIN_MS = 4 * DAY_MS


def _lookup(mapping: dict[str, int], interval: Column) -> Column:
    pairs = []
    for label, value in mapping.items():
        pairs += [F.lit(label), F.lit(value).cast("bigint")]
    return F.create_map(*pairs)[interval]


def is_interval(interval: Column) -> Column:
    """True when the label is one of the sixteen intervals; false for null."""
    return F.coalesce(interval.isin(INTERVALS), F.lit(False))


def plan_width_ms(interval: Column) -> Column:
    """Interval width for page planning; a month counts as 28 days."""
    return _lookup({**FIXED_WIDTH_MS, MONTH: PLANNING_MONTH_MS}, interval)


def fixed_width_ms(interval: Column) -> Column:
    """Interval width in ms, null for the calendar month and unknown labels."""
    return _lookup(FIXED_WIDTH_MS, interval)


def _grid_origin_ms(interval: Column) -> Column:
    return F.when(interval == F.lit(WEEK), F.lit(WEEK_ORIGIN_MS)).otherwise(F.lit(0)).cast("bigint")


def _utc_date_of_ms(ms: Column) -> Column:
    return F.date_from_unix_date(F.floor(ms / F.lit(DAY_MS)).cast("int"))


def _month_index(ms: Column) -> Column:
    d = _utc_date_of_ms(ms)
    return ((F.year(d) - F.lit(1970)) * F.lit(12) + F.month(d) - F.lit(1)).cast("bigint")


def slot_index(open_ms: Column, interval: Column) -> Column:
    """Number of the grid slot holding ``open_ms``: whole widths since the
    grid origin, or whole months since 1970-01 for ``1M``. Null for unknown
    labels."""
    width = fixed_width_ms(interval)
    fixed = F.floor((open_ms - _grid_origin_ms(interval)) / width).cast("bigint")
    return F.when(interval == F.lit(MONTH), _month_index(open_ms)).otherwise(fixed)


def slot_open_ms(index: Column, interval: Column) -> Column:
    """Open time in epoch ms of grid slot ``index``; inverse of slot_index on
    the grid."""
    month_start = F.add_months(F.lit("1970-01-01").cast("date"), index.cast("int"))
    month_ms = F.unix_date(month_start).cast("bigint") * F.lit(DAY_MS)
    fixed = _grid_origin_ms(interval) + index * fixed_width_ms(interval)
    return F.when(interval == F.lit(MONTH), month_ms).otherwise(fixed)


def on_grid(open_ms: Column, interval: Column) -> Column:
    """True when ``open_ms`` is a grid open time of the interval: a whole
    multiple of its width from 1970-01-01 UTC (weeks from Monday 1970-01-05),
    or the first instant of a UTC month for ``1M``. Null for unknown labels."""
    return slot_open_ms(slot_index(open_ms, interval), interval) == open_ms


def next_open_ms(open_ms: Column, interval: Column) -> Column:
    """Open time of the grid slot after the one holding ``open_ms``."""
    return slot_open_ms(slot_index(open_ms, interval) + F.lit(1), interval)
