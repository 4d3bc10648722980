"""Recorded exchange pages: classification, last-attempt choice and decoding.

A page body is a JSON array of positional rows. Decoding stays JVM-side:
``from_json(body, 'array<string>')`` yields the raw text of each element, a
second ``from_json`` splits an element into its values, and validation is a
set of column expressions. No Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.schema import CANDLE_COLUMNS

# Outcome labels of a recorded attempt.
OK = "ok"
EMPTY = "empty"
RATE_LIMITED = "rate_limited"
ERROR = "error"

# Reasons a page element is rejected, in the order they are tested.
SHORT_ROW = "short_row"
NOT_NUMBER = "not_number"
TRADES_OUT_OF_RANGE = "trades_out_of_range"

# Raw row positions 0 to 10 in the exchange's kline layout; later ones are ignored.
ROW_POSITIONS = [
    "open_time", "open", "high", "low", "close", "volume",
    "close_time", "quote_asset_volume", "number_of_trades",
    "taker_buy_base_volume", "taker_buy_quote_volume",
]
ROW_WIDTH = len(ROW_POSITIONS)
_WHOLE_POSITIONS = {"open_time", "close_time", "number_of_trades"}

# Seconds to wait on a 429 without a usable Retry-After header.
DEFAULT_RETRY_AFTER_S = 60

_DECIMAL_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_WHOLE_TEXT = r"^[+-]?[0-9]+(\.0*)?$"
_INT32_MIN = -(2**31)
_INT32_MAX = 2**31 - 1
# Epoch milliseconds of the years 1 to 9999, which Spark's timestamps hold.
_FIRST_MS, _LAST_MS = -62135596800000, 253402300799999
_JSON_SPACE = " \t\r\n"


def body_elements(body: Column) -> Column:
    """The elements of a JSON array body as raw text, or null when the body
    is not a JSON array (unparsable, truncated, an object or a scalar).
    White space around the JSON is allowed; trailing text is not."""
    parsed = F.from_json(body, "array<string>")
    # A string that holds array text would look like an array once unquoted; such rare bodies keep their quotes.
    quoted = F.transform(F.try_variant_get(F.try_parse_json(body), "$", "array<variant>"), lambda element: F.to_json(element))
    return F.when(is_json_array(body), F.when(body.rlike(r'"\s*\['), quoted).otherwise(parsed))


def is_json_array(body: Column) -> Column:
    """Whether the whole body is one JSON array. Spark's JSON functions stop at
    the end of the first value, so the body is read as the only field of an
    object, where anything behind it is an error. If the body closes that object
    itself, it is an error as the only element of an array."""
    trimmed = F.btrim(body, F.lit(_JSON_SPACE))
    field = F.json_object_keys(F.concat(F.lit('{"rows":'), body, F.lit("}")))
    element = F.json_array_length(F.concat(F.lit("["), body, F.lit("]")))
    return F.coalesce(
        trimmed.startswith("[") & trimmed.endswith("]") & (F.size(field) == 1) & (~body.contains("}") | (element == 1)),
        F.lit(False),
    )


def classify_pages(pages: DataFrame) -> DataFrame:
    """Label every attempt: 'rate_limited' (429), 'error' (another non-200
    status, or a 200 whose body is not a JSON array), 'empty' (a 200 with an
    empty array) or 'ok'. ``elements`` counts array elements for ok and
    empty; ``error_body`` keeps the body of errors."""
    n = F.when(is_json_array(F.col("body")), F.json_array_length(F.col("body")))
    outcome = (
        F.when(F.col("status") == 429, F.lit(RATE_LIMITED))
        .when(F.col("status") != 200, F.lit(ERROR))
        .when(n.isNull(), F.lit(ERROR))
        .when(n == 0, F.lit(EMPTY))
        .otherwise(F.lit(OK))
    )
    return (
        pages.withColumn("_n", n)
        .withColumn("outcome", outcome)
        .select(
            "fetch_id",
            "request_id",
            "status",
            "outcome",
            F.when(F.col("outcome").isin(OK, EMPTY), F.col("_n")).cast("int").alias("elements"),
            F.when(F.col("outcome") == ERROR, F.col("body")).alias("error_body"),
        )
    )


def chosen_attempts(pages: DataFrame) -> DataFrame:
    """The last attempt of each page (request_id, page_start_ms) by fetched_at
    (ties: highest fetch_id), as its fetch_id, and how many ``attempts`` the page had.
    One small row per attempt is compared; bodies stay where they are."""
    return pages.groupBy("request_id", "page_start_ms").agg(
        F.max(F.struct("fetched_at", "fetch_id")).alias("_last"),
        F.count(F.lit(1)).cast("int").alias("attempts"),
    ).select("request_id", "page_start_ms", F.col("_last.fetch_id").alias("fetch_id"), "attempts")


def last_attempts(pages: DataFrame) -> DataFrame:
    """One row per page: its last attempt with every attempt column, and
    ``attempts``. The chosen fetch ids are joined back to the attempts (one row
    per page, so Spark broadcasts them when their measured size is small)."""
    return pages.join(chosen_attempts(pages).select("fetch_id", "attempts"), "fetch_id")


def fetch_pages(plan: DataFrame, pages: DataFrame) -> DataFrame:
    """One response per planned page: the last recorded attempt of that page
    (same request_id and page_start_ms). A planned page with no attempt keeps
    null response columns and ``attempts`` 0; attempts that match no planned
    page are dropped. The plan meets the chosen fetch ids first, so a body moves
    once at most."""
    chosen = plan.join(chosen_attempts(pages), ["request_id", "page_start_ms"], "left")
    return chosen.join(pages.select("fetch_id", "status", "retry_after", "body"), "fetch_id", "left").select(
        "request_id",
        "page_no",
        "page_start_ms",
        "page_end_ms",
        "fetch_id",
        "status",
        "retry_after",
        "body",
        F.coalesce(F.col("attempts"), F.lit(0)).cast("int").alias("attempts"),
    )


def _value(values: Column, i: int) -> Column:
    return F.get(values, F.lit(i))


def element_values(element: Column) -> Column:
    """The values of a raw page element as text, or null when it is not a
    JSON array."""
    return F.from_json(element, "array<string>")


def element_reason(values: Column) -> Column:
    """Why a page element (its values, from element_values) cannot be
    decoded, or null when it can: short_row, not_number or
    trades_out_of_range, the first that applies."""
    short = values.isNull() | (F.size(values) < ROW_WIDTH)
    not_number = F.lit(False)
    for i, name in enumerate(ROW_POSITIONS):
        v = _value(values, i)
        pattern = _WHOLE_TEXT if name in _WHOLE_POSITIONS else _DECIMAL_TEXT
        not_number = not_number | F.coalesce(~v.rlike(pattern), F.lit(True))
        if name not in _WHOLE_POSITIONS:
            # Amounts must also stay finite as doubles.
            not_number = not_number | ~F.coalesce(F.abs(v.try_cast("double")) < float("inf"), F.lit(False))
        elif name != "number_of_trades":
            # Times must be instants that a timestamp can hold.
            not_number = not_number | ~F.coalesce(v.try_cast("decimal(38,0)").between(_FIRST_MS, _LAST_MS), F.lit(False))
    trades = (_value(values, 8)).try_cast("decimal(38,0)")
    out_of_range = F.coalesce(~trades.between(_INT32_MIN, _INT32_MAX), F.lit(True))
    return (
        F.when(short, F.lit(SHORT_ROW))
        .when(not_number, F.lit(NOT_NUMBER))
        .when(out_of_range, F.lit(TRADES_OUT_OF_RANGE))
    )


def _typed_candle(values: Column) -> list[Column]:
    def amount(i: int) -> Column:
        return (_value(values, i)).try_cast("double")

    def whole(i: int) -> Column:
        return (_value(values, i)).try_cast("decimal(38,0)").try_cast("bigint")

    def instant(i: int) -> Column:
        return F.timestamp_millis(F.when(whole(i).between(_FIRST_MS, _LAST_MS), whole(i)))

    return [
        instant(0).alias("open_time"),
        instant(6).alias("close_time"),
        F.col("symbol"),
        F.col("interval"),
        amount(1).alias("open"),
        amount(2).alias("high"),
        amount(3).alias("low"),
        amount(4).alias("close"),
        amount(5).alias("volume"),
        amount(7).alias("quote_asset_volume"),
        whole(8).try_cast("int").alias("number_of_trades"),
        amount(9).alias("taker_buy_base_volume"),
        amount(10).alias("taker_buy_quote_volume"),
    ]


def explode_elements(pages: DataFrame, keep: list[str], raw: bool = False) -> DataFrame:
    """One row per element of every JSON-array body: ``keep`` columns,
    ``row_index`` (0-based), the reject ``reason`` and the thirteen typed
    candle columns (meaningful where reason is null; symbol and interval
    come from the page row). With ``raw`` the element's text is kept too.
    Bodies that are not JSON arrays give no rows.

    Each body and each element is parsed once; the parsed values are
    dropped before the result is used, so landing it stores compact typed
    columns. Parsing is the costly part and a landing table can be a single
    file, so the pages are dealt out evenly first."""
    carry = [k for k in keep if k not in ("symbol", "interval")]
    tasks = int(pages.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    elements = pages.repartition(tasks, *carry).select(
        *carry, "symbol", "interval", F.posexplode(body_elements(F.col("body"))).alias("row_index", "raw")
    )
    parsed = elements.withColumn("row_index", F.col("row_index").cast("int")).withColumn(
        "values", element_values(F.col("raw"))
    )
    values = F.col("values")
    return parsed.select(
        *carry,
        "row_index",
        *(["raw"] if raw else []),
        element_reason(values).alias("reason"),
        *_typed_candle(values),
    )


def decode_elements(elements: DataFrame, keep: list[str]) -> DataFrame:
    """Typed candles of accepted elements (reason null): ``keep`` columns,
    ``row_index`` and the thirteen candle columns."""
    return elements.where(F.col("reason").isNull()).select(*keep, "row_index", *CANDLE_COLUMNS)


def decode_pages(pages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Turn status-200 JSON-array bodies into typed candles tagged with the
    page's symbol and interval.

    Returns ``(candles, rejects)``: candles hold fetch_id, row_index and the
    thirteen candle columns; rejects hold fetch_id, row_index and reason.
    Both read the same element table; land it first (see plans.workspace)
    when both are consumed, so the bodies are parsed once."""
    ok200 = pages.where(F.col("status") == 200)
    elements = explode_elements(ok200, ["fetch_id", "symbol", "interval"])
    candles = decode_elements(elements, ["fetch_id"])
    rejects = elements.where(F.col("reason").isNotNull()).select("fetch_id", "row_index", "reason")
    return candles, rejects


def malformed_page_rows(pages: DataFrame) -> DataFrame:
    """Every undecodable element of status-200 bodies with its reason, and
    one 'bad_body' row (row_index null) per status-200 body that is not a
    JSON array. ``raw`` is the element's text (the body for bad bodies)."""
    ok200 = pages.where(F.col("status") == 200)
    bad_bodies = ok200.where(body_elements(F.col("body")).isNull()).select(
        "fetch_id",
        "request_id",
        F.lit(None).cast("int").alias("row_index"),
        F.lit("bad_body").alias("reason"),
        F.col("body").alias("raw"),
    )
    elements = explode_elements(ok200, ["fetch_id", "request_id"], raw=True)
    bad_rows = elements.where(F.col("reason").isNotNull()).select(
        "fetch_id", "request_id", "row_index", "reason", "raw"
    )
    return bad_rows.unionByName(bad_bodies)


def page_usability(last: DataFrame, rejects: DataFrame) -> DataFrame:
    """Judge last attempts: a page is usable when its status is 200, its body
    is a JSON array and no element was rejected. ``last`` needs fetch_id,
    status and body; ``rejects`` fetch_id. Adds ``usable`` and ``reason``
    ('rate_limited', 'error' or 'malformed', null when usable)."""
    bad = rejects.select("fetch_id").distinct().withColumn("_rejected", F.lit(True))
    judged = last.join(bad, "fetch_id", "left")
    reason = (
        F.when(F.col("status") == 429, F.lit(RATE_LIMITED))
        .when(F.col("status") != 200, F.lit(ERROR))
        .when(~is_json_array(F.col("body")), F.lit("malformed"))
        .when(F.coalesce(F.col("_rejected"), F.lit(False)), F.lit("malformed"))
    )
    return judged.withColumn("reason", reason).withColumn("usable", F.col("reason").isNull()).drop("_rejected")


def rate_limit_summary(pages: DataFrame) -> DataFrame:
    """Per request with at least one 429: the number of 429 attempts, the
    seconds of waiting they asked for (Retry-After as whole seconds, 60 when
    absent or not whole) and whether every limited page got a later 200."""
    wait = F.coalesce(
        F.when(F.col("retry_after").rlike(r"^\s*[0-9]+\s*$"), (F.trim(F.col("retry_after"))).try_cast("bigint")),
        F.lit(DEFAULT_RETRY_AFTER_S).cast("bigint"),
    )
    per_page = pages.groupBy("request_id", "page_start_ms").agg(
        F.count_if(F.col("status") == 429).alias("_limited"),
        F.sum(F.when(F.col("status") == 429, wait)).alias("_wait"),
        F.max(F.when(F.col("status") == 429, F.col("fetched_at"))).alias("_last_limit"),
        F.max(F.when(F.col("status") == 200, F.col("fetched_at"))).alias("_last_ok"),
    ).where(F.col("_limited") > 0)
    recovered = F.coalesce(F.col("_last_ok") > F.col("_last_limit"), F.lit(False))
    return per_page.groupBy("request_id").agg(
        F.sum("_limited").cast("bigint").alias("rate_limited"),
        F.sum("_wait").cast("bigint").alias("wait_seconds"),
        F.bool_and(recovered).alias("recovered"),
    )


def request_page_coverage(plan: DataFrame, pages: DataFrame) -> DataFrame:
    """Per valid request: planned pages, pages with an attempt, missing ones,
    retried ones (more than one attempt), all attempts of its planned pages,
    and pages whose last attempt is a 200."""
    last = last_attempts(pages).select("request_id", "page_start_ms", "status", "attempts")
    joined = plan.select("request_id", "page_start_ms").join(last, ["request_id", "page_start_ms"], "left")
    attempts = F.coalesce(F.col("attempts"), F.lit(0))
    return joined.groupBy("request_id").agg(
        F.count(F.lit(1)).alias("planned_pages"),
        F.count_if(attempts > 0).alias("fetched_pages"),
        F.count_if(attempts == 0).alias("missing_pages"),
        F.count_if(attempts > 1).alias("retried_pages"),
        F.sum(attempts).cast("bigint").alias("attempts"),
        F.count_if(F.col("status") == 200).alias("ok_pages"),
    )

