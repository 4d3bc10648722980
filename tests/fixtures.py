"""Builders of small tables for the tests. All values are made up: round numbers
that make a broken rule easy to see."""

import datetime as dt
import json

from candela.schema import BATCH_SCHEMA, CANDLE_COLUMNS, CANDLE_SCHEMA, PAGE_SCHEMA, REQUEST_SCHEMA

UTC = dt.timezone.utc
#: 2024-09-03 10:15 UTC.
START_MS = 1725358500000


def ts(ms: int) -> dt.datetime:
    return dt.datetime.fromtimestamp(ms / 1000, tz=UTC)


def candle(minute: int = 0, **changes) -> dict:
    """A valid one-minute candle ``minute`` minutes after the start, with changes."""
    opened = START_MS + minute * 60_000
    values = dict(
        open_time=ts(opened), close_time=ts(opened + 59_999), symbol="NOVACOIN", interval="1m",
        open=10.0, high=13.0, low=9.0, close=12.0, volume=4.0, quote_asset_volume=44.0,
        number_of_trades=8, taker_buy_base_volume=1.0, taker_buy_quote_volume=11.0)
    return values | changes


def element(minute: int = 0, **changes) -> str:
    """The same candle as one row of an exchange response; changes by position, as p0 to p11."""
    opened = START_MS + minute * 60_000
    values = [opened, "10", "13", "9", "12", "4", opened + 59_999, "44", 8, "1", "11", "0"]
    for place, value in changes.items():
        values[int(place[1:])] = value
    return json.dumps(values)


def candles(spark, *rows):
    return spark.createDataFrame([tuple(r[c] for c in CANDLE_COLUMNS) for r in rows], CANDLE_SCHEMA)


def batch(spark, batch_id, ingested_ms, *rows):
    data = [(batch_id, ts(ingested_ms)) + tuple(r[c] for c in CANDLE_COLUMNS) for r in rows]
    return spark.createDataFrame(data, BATCH_SCHEMA)


def pages(spark, *rows):
    return spark.createDataFrame(list(rows), PAGE_SCHEMA)


def page(fetch_id, body, status=200, request_id=1, symbol="NOVACOIN", interval="1m",
         start_ms=START_MS, end_ms=START_MS + 86_399_999, fetched_ms=START_MS + 90_000_000, retry_after=None):
    return (fetch_id, request_id, symbol, interval, start_ms, end_ms, 1000, status, retry_after, body, ts(fetched_ms))


def requests(spark, *rows):
    return spark.createDataFrame(list(rows), REQUEST_SCHEMA)


def request(request_id, symbol="NOVACOIN", interval="1m", start="2024-09-03", end="2024-09-03", batch_size=None,
            mode=None, dry_run=None, submitted_ms=START_MS + 90_000_000):
    return (request_id, symbol, interval, start, end, batch_size, mode, dry_run, ts(submitted_ms))
