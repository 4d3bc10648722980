"""Load requests: validation, UTC bounds, page planning and re-submissions.

A request asks for one series over whole UTC days. These operators turn a
table of requests into the page plan the loader fetches, without any
per-request driver loop: each request becomes rows through ``sequence`` and
``explode`` on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.functions.intervals import DAY_MS, is_interval, plan_width_ms
from candela.functions.times import day_start_ms
from candela.schema import MAX_PAGE_SIZE, UPSERT

# The end of a requested day is 23:59:59.000 UTC, not .999.
END_OF_DAY_MS = DAY_MS - 1000

# Pages are planned in two levels so no request builds one huge array:
# first chunks of this many pages, then the pages of each chunk.
PAGES_PER_CHUNK = 4096

_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def _parse_day(text: Column) -> Column:
    """A 'YYYY-MM-DD' string as a date; null when absent, of another form or
    not a real calendar day."""
    return F.when(text.rlike(_DATE_TEXT), F.try_to_date(text, "yyyy-MM-dd"))


def validate_requests(requests: DataFrame) -> DataFrame:
    """Check and normalize each submitted request.

    The symbol is upper-cased (white space kept, no listing check); a null
    page size becomes 1000, a null mode 'upsert' and a null dry_run false.
    ``error`` names the first rule broken, in this order: invalid_interval,
    invalid_batch_size (outside 1..1000), invalid_date (a date absent or not
    real), reversed_range (end before start). ``valid`` is ``error is null``.
    """
    batch_size = F.coalesce(F.col("batch_size"), F.lit(MAX_PAGE_SIZE)).cast("int")
    start = _parse_day(F.col("start_date"))
    end = _parse_day(F.col("end_date"))
    out = requests.select(
        F.col("request_id"),
        F.upper(F.col("symbol")).alias("symbol"),
        F.col("interval"),
        start.alias("start_date"),
        end.alias("end_date"),
        batch_size.alias("batch_size"),
        F.coalesce(F.col("mode"), F.lit(UPSERT)).alias("mode"),
        F.coalesce(F.col("dry_run"), F.lit(False)).alias("dry_run"),
        F.col("submitted_at"),
    )
    error = (
        F.when(~is_interval(F.col("interval")), F.lit("invalid_interval"))
        .when(~F.col("batch_size").between(1, MAX_PAGE_SIZE), F.lit("invalid_batch_size"))
        .when(F.col("start_date").isNull() | F.col("end_date").isNull(), F.lit("invalid_date"))
        .when(F.col("end_date") < F.col("start_date"), F.lit("reversed_range"))
    )
    return out.withColumn("error", error).withColumn("valid", F.col("error").isNull())


def request_bounds(valid: DataFrame) -> DataFrame:
    """Add the UTC epoch-millisecond range of each valid request:
    ``start_ms`` at 00:00:00.000 of start_date and ``end_ms`` at 23:59:59.000
    of end_date."""
    return valid.withColumn("start_ms", day_start_ms(F.col("start_date"))).withColumn(
        "end_ms", day_start_ms(F.col("end_date")) + F.lit(END_OF_DAY_MS)
    )


def valid_requests(requests: DataFrame) -> DataFrame:
    """The valid requests of a raw request table, with their bounds."""
    return request_bounds(validate_requests(requests).where(F.col("valid")))


def plan_pages(bounded: DataFrame) -> DataFrame:
    """Cover each request's ``[start_ms, end_ms]`` with pages of at most
    ``batch_size`` candles, with no gap and no overlap.

    A page spans ``batch_size * width`` ms (a month counts as 28 days, so a
    page never holds more than batch_size candles); page_end_ms is clipped at
    end_ms. Both bounds are inclusive on open_time. ``bounded`` holds
    request_id, symbol, interval, start_ms, end_ms and batch_size; extra
    columns are carried along.
    """
    step = F.col("batch_size").cast("bigint") * plan_width_ms(F.col("interval"))
    chunk_span = step * F.lit(PAGES_PER_CHUNK)
    chunks = bounded.withColumn("_step", step).withColumn(
        "_chunk_start",
        F.explode(F.sequence(F.col("start_ms"), F.col("end_ms"), chunk_span)),
    )
    chunk_end = F.least(F.col("_chunk_start") + F.col("_step") * F.lit(PAGES_PER_CHUNK) - 1, F.col("end_ms"))
    pages = chunks.withColumn(
        "page_start_ms", F.explode(F.sequence(F.col("_chunk_start"), chunk_end, F.col("_step")))
    )
    return pages.select(
        *[c for c in bounded.columns if c not in ("page_no",)],
        ((F.col("page_start_ms") - F.col("start_ms")) / F.col("_step")).cast("int").alias("page_no"),
        F.col("page_start_ms"),
        F.least(F.col("page_start_ms") + F.col("_step") - 1, F.col("end_ms")).alias("page_end_ms"),
        F.col("batch_size").alias("page_limit"),
    )


def duplicate_requests(requests: DataFrame) -> DataFrame:
    """Find re-submitted requests: valid requests whose seven normalized
    parameters equal an earlier request's. The first by submitted_at (ties:
    request_id) is the original; every later member gives one row with the
    original's id and the delay in milliseconds."""
    params = ["symbol", "interval", "start_date", "end_date", "batch_size", "mode", "dry_run"]
    v = validate_requests(requests).where(F.col("valid"))
    first = v.groupBy(*params).agg(
        F.min(F.struct("submitted_at", "request_id")).alias("_first"),
        F.count(F.lit(1)).alias("_members"),
    ).where(F.col("_members") > 1)
    joined = v.join(first, on=[v[p].eqNullSafe(first[p]) for p in params], how="inner")
    return joined.where(F.col("request_id") != F.col("_first.request_id")).select(
        F.col("request_id"),
        F.col("_first.request_id").alias("original_request_id"),
        F.floor((F.unix_micros(F.col("submitted_at")) - F.unix_micros(F.col("_first.submitted_at"))) / F.lit(1000))
        .cast("bigint").alias("delay_ms"),
    )


def plan_incremental_requests(cursor: DataFrame, end_ms: int, batch_size: int = MAX_PAGE_SIZE) -> DataFrame:
    """Plan the next load of every series from its cursor up to ``end_ms``.

    ``cursor`` is the output of series_cursor. Series already past end_ms
    give no row."""
    return cursor.where(F.col("next_start_ms") <= F.lit(end_ms)).select(
        "symbol",
        "interval",
        F.col("next_start_ms").alias("start_ms"),
        F.lit(end_ms).cast("bigint").alias("end_ms"),
        F.lit(batch_size).cast("int").alias("batch_size"),
        F.lit(UPSERT).alias("mode"),
    )

