"""Page plans tile each request's range exactly, for every interval."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from candela.functions.intervals import FIXED_WIDTH_MS, INTERVALS, PLANNING_MONTH_MS
from candela.operators import requests as R
from fixtures import request, requests


@pytest.mark.parametrize("interval", INTERVALS)
def test_pages_tile_the_range(spark, interval):
    rnd = random.Random(interval)
    rows = [request(i, interval=interval, start="2024-01-01", end=rnd.choice(["2024-01-01", "2024-01-03", "2024-02-29"]),
                    batch_size=rnd.choice([1, 7, 500, 1000])) for i in range(3)]
    valid = R.valid_requests(requests(spark, *rows))
    width = FIXED_WIDTH_MS.get(interval, PLANNING_MONTH_MS)
    plan = R.plan_pages(valid)
    # Every page follows the previous one with no gap, is numbered in
    # order and spans at most batch_size widths; checked inside Spark, as a
    # one-second range with one-candle pages has millions of pages.
    order = Window.partitionBy("request_id").orderBy("page_no")
    checked = plan.withColumn("prev_end", F.lag("page_end_ms").over(order)).withColumn(
        "prev_no", F.lag("page_no").over(order)
    )
    per_request = checked.groupBy("request_id").agg(
        F.min("page_start_ms").alias("first"),
        F.max("page_end_ms").alias("last"),
        F.min("page_no").alias("min_no"),
        F.count(F.lit(1)).alias("pages"),
        F.max("page_no").alias("max_no"),
        F.count_if(F.col("prev_end").isNotNull() & (F.col("page_start_ms") != F.col("prev_end") + 1)).alias("gaps"),
        F.count_if(F.col("prev_no").isNotNull() & (F.col("page_no") != F.col("prev_no") + 1)).alias("jumps"),
        F.count_if(F.col("page_end_ms") - F.col("page_start_ms") + 1 > F.col("page_limit").cast("bigint") * width).alias("too_long"),
        F.count_if(F.col("page_end_ms") < F.col("page_start_ms")).alias("empty"),
    )
    got = {r["request_id"]: r for r in per_request.collect()}
    bounds = {r["request_id"]: r for r in valid.collect()}
    assert set(got) == set(bounds)
    for rid, g in got.items():
        b = bounds[rid]
        assert (g["first"], g["last"]) == (b["start_ms"], b["end_ms"])
        assert g["min_no"] == 0 and g["max_no"] == g["pages"] - 1
        assert g["gaps"] == g["jumps"] == g["too_long"] == g["empty"] == 0


def test_one_second_day_with_page_size_one_plans_every_second(spark):
    valid = R.valid_requests(requests(spark, request(1, interval="1s", batch_size=1)))
    plan = R.plan_pages(valid)
    assert plan.count() == 86400
    assert plan.agg(F.max("page_end_ms")).first()[0] == valid.first()["end_ms"]
