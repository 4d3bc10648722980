"""Each check counts the rows that break its rule and no others."""

import pytest

from candela.operators import quality as Q
from fixtures import candle, candles

NAN = float("nan")


def counts(df):
    return [r["violations"] for r in Q.quality_report(df).orderBy("ordinal").collect()]


@pytest.mark.parametrize("rows, expected", [
    ([candle(0), candle(1)], [0, 0, 0, 0, 0]),
    ([candle(0, low=None, close=None), candle(1)], [2, 0, 0, 0, 0]),
    ([candle(0, high=11.5), candle(1, low=10.5), candle(2, high=13.0, open=13.0)], [0, 2, 0, 0, 0]),
    ([candle(0, high=NAN), candle(1, open=NAN)], [0, 1, 0, 0, 0]),  # NaN is above every number
    ([candle(0, close_time=candle(0)["open_time"]), candle(2, close_time=candle(1)["open_time"])], [0, 0, 2, 0, 0]),
    ([candle(0, volume=-0.5), candle(1, volume=0.0)], [0, 0, 0, 1, 0]),
    ([candle(0), candle(0), candle(0, volume=5.0), candle(0, interval="3m")], [0, 0, 0, 0, 2]),
])
def test_counts(spark, rows, expected):
    assert counts(candles(spark, *rows)) == expected


def test_no_rows_break_no_rule(spark):
    assert counts(candles(spark, candle()).limit(0)) == [0, 0, 0, 0, 0]


def test_refusal_says_which_rule_is_broken(spark):
    with pytest.raises(ValueError, match="1 candles have a volume below zero"):
        Q.gate_or_raise(candles(spark, candle(0, volume=-2.0), candle(1)))
