"""Reads and row checks leave out the work that their result doesn't need."""

import datetime as dt

import pytest

from candela.functions.times import epoch_ms_to_timestamp
from candela.plans import table


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_filters_where_files_are_read(spark, data_dir):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")  # else the plan cuts off the list of filters
    plan = plan_of(table.scan_candles(spark, f"{data_dir}/sf0.001", symbols=["VELDRAUSDT"]))
    pushed = plan[plan.index("PushedFilters"):]
    assert "EqualTo(symbol,VELDRAUSDT)" in pushed and "GreaterThanOrEqual(open_time" in pushed


def test_times_without_a_zone_are_utc(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        df = spark.sql("SELECT TIMESTAMP_NTZ '2024-07-01 00:00:01.25' AS t")
        row = epoch_ms_to_timestamp(df, {"t": "at"}).selectExpr("unix_millis(at) AS ms").first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.ms == int(dt.datetime(2024, 7, 1, 0, 0, 1, 250000, dt.timezone.utc).timestamp() * 1000)
