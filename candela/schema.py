"""Column names and Spark types shared by every candela job.

A candle (kline) belongs to a series ``(symbol, interval)`` and is keyed by
``(symbol, interval, open_time)``. The stored table adds ``open_date``, the UTC
day of ``open_time``, which together with ``symbol`` is its partition value.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The key of a candle.
KEY = ["symbol", "interval", "open_time"]

# The series a candle belongs to.
SERIES = ["symbol", "interval"]

# The thirteen candle columns, in table order, with their table types.
CANDLE_FIELDS = [
    ("open_time", T.TimestampType()),
    ("close_time", T.TimestampType()),
    ("symbol", T.StringType()),
    ("interval", T.StringType()),
    ("open", T.DoubleType()),
    ("high", T.DoubleType()),
    ("low", T.DoubleType()),
    ("close", T.DoubleType()),
    ("volume", T.DoubleType()),
    ("quote_asset_volume", T.DoubleType()),
    ("number_of_trades", T.IntegerType()),
    ("taker_buy_base_volume", T.DoubleType()),
    ("taker_buy_quote_volume", T.DoubleType()),
]
CANDLE_COLUMNS = [name for name, _ in CANDLE_FIELDS]

# Columns the table requires to be non-null.
REQUIRED_COLUMNS = [
    "open_time", "close_time", "symbol", "interval",
    "open", "high", "low", "close", "volume",
]

# Columns that may be null in the table.
OPTIONAL_COLUMNS = [c for c in CANDLE_COLUMNS if c not in REQUIRED_COLUMNS]

# Price columns and the amounts a NaN check looks at.
PRICE_COLUMNS = ["open", "high", "low", "close"]

CANDLE_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, dtype in CANDLE_FIELDS]
)

# The stored table: the candle columns plus the partition day.
PARTITION_COLUMNS = ["open_date", "symbol"]
TABLE_COLUMNS = CANDLE_COLUMNS + ["open_date"]
TABLE_SCHEMA = T.StructType(
    CANDLE_SCHEMA.fields + [T.StructField("open_date", T.DateType(), True)]
)

# Incoming candle batches: the candle columns plus arrival metadata.
BATCH_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("ingested_at", T.TimestampType(), True),
    ]
    + CANDLE_SCHEMA.fields
)

# Submitted load requests.
REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("request_id", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("interval", T.StringType(), True),
        T.StructField("start_date", T.StringType(), True),
        T.StructField("end_date", T.StringType(), True),
        T.StructField("batch_size", T.IntegerType(), True),
        T.StructField("mode", T.StringType(), True),
        T.StructField("dry_run", T.BooleanType(), True),
        T.StructField("submitted_at", T.TimestampType(), True),
    ]
)

# Recorded exchange responses, one row per fetch attempt.
PAGE_SCHEMA = T.StructType(
    [
        T.StructField("fetch_id", T.LongType(), True),
        T.StructField("request_id", T.LongType(), True),
        T.StructField("symbol", T.StringType(), True),
        T.StructField("interval", T.StringType(), True),
        T.StructField("page_start_ms", T.LongType(), True),
        T.StructField("page_end_ms", T.LongType(), True),
        T.StructField("page_limit", T.IntegerType(), True),
        T.StructField("status", T.IntegerType(), True),
        T.StructField("retry_after", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
        T.StructField("fetched_at", T.TimestampType(), True),
    ]
)

# Default and largest page size the exchange serves.
MAX_PAGE_SIZE = 1000

# Write modes of the loader; upsert is the default.
UPSERT = "upsert"
APPEND = "append"
