"""Jobs over load requests and recorded pages.

Each job takes a session and the folder holding the landing tables and
returns a DataFrame; jobs with side outputs write them under the session's
checkpoint folder (see plans.workspace).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candela.functions import times
from candela.operators import pages as P
from candela.operators import requests as R
from candela.plans.workspace import Workspace
from candela.schema import CANDLE_COLUMNS
from candela.sources.tables import read_pages, read_requests


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Every submitted request, normalized, with ``valid`` and ``error``."""
    return R.validate_requests(read_requests(spark, folder)).select(
        "request_id", "symbol", "interval", "start_date", "end_date", "batch_size", "mode", "dry_run", "valid", "error"
    )


def request_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """The UTC epoch-millisecond range of each valid request."""
    return R.valid_requests(read_requests(spark, folder)).select(
        "request_id", "symbol", "interval", "start_ms", "end_ms"
    )


def planned_pages(spark: SparkSession, folder: str) -> DataFrame:
    return R.plan_pages(R.valid_requests(read_requests(spark, folder)))


def plan_pages(spark: SparkSession, folder: str) -> DataFrame:
    """The page plan of every valid request: pages of at most batch_size
    candles tiling its range."""
    return planned_pages(spark, folder).select(
        "request_id", "symbol", "interval", "page_no", "page_start_ms", "page_end_ms", "page_limit"
    )


def duplicate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Re-submitted requests with the id of their original."""
    return R.duplicate_requests(read_requests(spark, folder))


def fetch_pages(spark: SparkSession, folder: str) -> DataFrame:
    """One response per planned page from the recorded attempts (the last
    attempt), landed so that later steps never fetch again."""
    responses = P.fetch_pages(planned_pages(spark, folder), read_pages(spark, folder))
    return Workspace(spark, "fetch_pages").land(responses, "responses")


def classify_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded attempt labelled ok, empty, rate_limited or error."""
    return P.classify_pages(read_pages(spark, folder))


def epoch_ms_to_timestamp(spark: SparkSession, folder: str) -> DataFrame:
    """Page bounds of every attempt as UTC timestamps."""
    pages = read_pages(spark, folder)
    converted = times.epoch_ms_to_timestamp(pages, {"page_start_ms": "page_start", "page_end_ms": "page_end"})
    return converted.select("fetch_id", "page_start", "page_end")


def decode_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Typed candles of every status-200 JSON-array body. Rejected rows are
    written to the run's ``rejected`` table with fetch_id, row_index and
    reason."""
    ws = Workspace(spark, "decode_pages")
    pages = read_pages(spark, folder).where(F.col("status") == 200)
    elements = ws.land(P.explode_elements(pages, ["fetch_id", "symbol", "interval"]), "elements")
    ws.land(elements.where(F.col("reason").isNotNull()).select("fetch_id", "row_index", "reason"), "rejected")
    return P.decode_elements(elements, ["fetch_id"])


def malformed_page_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Undecodable elements and non-array bodies of status-200 attempts."""
    return P.malformed_page_rows(read_pages(spark, folder))


def decoded_last_attempts(spark: SparkSession, folder: str, ws: Workspace) -> tuple[DataFrame, DataFrame]:
    """Decode the last attempt of every recorded page.

    Returns ``(judged, candles)``: one row per page's last attempt with
    ``usable`` and ``reason``, and the candles of usable attempts with
    request_id, fetch_id and row_index. Bodies are parsed once; the element
    table is landed in the workspace."""
    last = P.last_attempts(read_pages(spark, folder))
    elements = ws.land(
        P.explode_elements(last.where(F.col("status") == 200), ["request_id", "fetch_id", "symbol", "interval"]),
        "elements",
    )
    rejects = elements.where(F.col("reason").isNotNull())
    judged = P.page_usability(
        last.select("request_id", "page_start_ms", "fetch_id", "status", "body", "fetched_at"), rejects
    )
    judged = ws.land(judged.drop("body"), "judged")
    usable = judged.where(F.col("usable")).select("fetch_id")
    candles = P.decode_elements(elements.join(usable, "fetch_id", "left_semi"), ["request_id", "fetch_id"])
    return judged, candles


def load_recorded_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the usable last attempts of recorded pages into candles.

    Unusable last attempts are written to the run's ``quarantine`` table
    with fetch_id, status and reason; the decoded candles to ``candles``."""
    ws = Workspace(spark, "load_recorded_pages")
    judged, candles = decoded_last_attempts(spark, folder, ws)
    ws.land(judged.where(~F.col("usable")).select("fetch_id", "status", "reason"), "quarantine")
    return ws.land(candles.select("request_id", "fetch_id", "row_index", *CANDLE_COLUMNS), "candles")


def request_page_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Planned against recorded pages per valid request."""
    plan = planned_pages(spark, folder)
    cover = P.request_page_coverage(plan, read_pages(spark, folder))
    return cover


def rate_limit_summary(spark: SparkSession, folder: str) -> DataFrame:
    """429 responses, requested waiting and recovery per request."""
    return P.rate_limit_summary(read_pages(spark, folder))


def plan_incremental_requests(spark: SparkSession, folder: str, end_ms: int = 1751327999000) -> DataFrame:
    """The next load of every stored series up to ``end_ms`` (by default
    2025-06-30 23:59:59.000 UTC)."""
    from candela.plans.table import series_cursor

    return R.plan_incremental_requests(series_cursor(spark, folder), end_ms)


def cursor_paginate(spark: SparkSession, folder: str) -> DataFrame:
    """Replay sequential cursor pagination for every valid request over the
    candles of its usable last attempts: one row per call with its start,
    the candles it returns and the last close time."""
    from candela.operators.pagination import paginate

    ws = Workspace(spark, "cursor_paginate")
    _, candles = decoded_last_attempts(spark, folder, ws)
    exchange = ws.land(
        candles.select(
            "request_id",
            times.epoch_ms(F.col("open_time")).alias("open_ms"),
            times.epoch_ms(F.col("close_time")).alias("close_ms"),
            "fetch_id",
            "row_index",
        ),
        "exchange",
    )
    requests = ws.land(
        R.valid_requests(read_requests(spark, folder)).select("request_id", "interval", "start_ms", "end_ms", "batch_size"),
        "requests",
    )
    return ws.land(paginate(exchange, requests), "calls")
