"""Exchange responses: which are usable, and what becomes of each of their rows."""

import json

import pytest
from pyspark.sql import functions as F

from candela.operators import pages as P
from fixtures import START_MS, element, page, pages


def test_outcome_of_each_kind_of_response(spark):
    two = f"[{element(0)},{element(1)}]"
    cases = {  # body, status: outcome, elements
        (two, 200): ("ok", 2), ("\n\t" + two + "\r\n", 200): ("ok", 2), (" [\n] ", 200): ("empty", 0),
        (two[:-3], 200): ("error", None), (f"{two} {two}", 200): ("error", None), (two + "]", 200): ("error", None), (two + "},{" + two, 200): ("error", None),
        ('{"why": "busy"}', 200): ("error", None), ("<html>", 502): ("error", None), ("", 429): ("rate_limited", None),
    }
    recorded = pages(spark, *[page(i, body, status) for i, (body, status) in enumerate(cases)])
    got = {r["fetch_id"]: (r["outcome"], r["elements"]) for r in P.classify_pages(recorded).collect()}
    assert got == dict(enumerate(cases.values()))


def test_row_becomes_a_typed_candle_of_the_page(spark):
    body = "\n" + json.dumps([json.loads(element(3, p1=0.1, p5="1e-3"))])
    accepted, rejected = P.decode_pages(pages(spark, page(7, body, symbol="OTHERCOIN", interval="3m")))
    row = accepted.withColumn("ms", F.unix_millis("open_time")).first()
    assert rejected.count() == 0
    assert (row["fetch_id"], row["symbol"], row["interval"], row["ms"]) == (7, "OTHERCOIN", "3m", START_MS + 180_000)
    assert (row["open"], row["volume"], row["number_of_trades"]) == (0.1, 0.001, 8)


@pytest.mark.parametrize("bad, reason", [
    (json.dumps(json.loads(element())[:10]), "short_row"),
    ("null", "short_row"),
    (json.dumps(element()), "short_row"),  # a string that holds an array's text
    (element(p5="1e999"), "not_number"),
    (element(p2="NaN"), "not_number"),
    (element(p3=None), "not_number"),
    (element(p0=10**18), "not_number"),
    (element(p6=10**24), "not_number"),
    (element(p0=START_MS + 0.5), "not_number"),
    (element(p8=2**31), "trades_out_of_range"),
])
def test_unusable_row_is_rejected_alone(spark, bad, reason):
    accepted, rejected = P.decode_pages(pages(spark, page(1, f"[{element(0)},{bad},{element(1)}]")))
    assert [(r["row_index"], r["reason"]) for r in rejected.collect()] == [(1, reason)]
    assert sorted(r["row_index"] for r in accepted.collect()) == [0, 2]


@pytest.mark.parametrize("behind", [" [1]", "]", " x", ',"rows":[1]', '},{"rows":[1]'])
def test_body_with_text_after_the_array_gives_no_candle(spark, behind):
    recorded = pages(spark, page(1, f"[{element(0)}]{behind}"))
    assert P.decode_pages(recorded)[0].count() == 0
    assert [r["reason"] for r in P.malformed_page_rows(recorded).collect()] == ["bad_body"]
