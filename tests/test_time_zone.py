"""Calendar days and bounds are UTC whatever the session time zone."""

from candela.operators import requests as R
from candela.plans import table as T
from fixtures import request, requests


def test_days_and_bounds_ignore_the_session_zone(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    reqs = requests(spark, request(1, start="2024-03-10", end="2024-03-11"))
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        results = []
        for zone in ("UTC", "Asia/Tokyo", "America/Los_Angeles"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            days = sorted(tuple(r) for r in T.with_calendar_columns(spark, folder)
                          .select("symbol", "interval", "open_time", "year", "month", "day", "open_date")
                          .selectExpr("symbol", "interval", "unix_millis(open_time)", "year", "month", "day",
                                      "cast(open_date as string)").collect())
            bounds = R.valid_requests(reqs).select("start_ms", "end_ms").first()
            results.append((days, tuple(bounds)))
        assert results[0] == results[1] == results[2]
        assert results[0][1] == (1710028800000, 1710201599000)
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
