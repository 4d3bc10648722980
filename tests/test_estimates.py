"""Approximate reports stay within their stated error of exact answers,
and the anomaly scorer finds moves planted in otherwise calm series."""

import math
import random
from candela.operators import anomalies as A
from fixtures import candle, candles


def test_anomaly_scores_find_planted_moves(spark):
    # Made-up calm one-minute series with a few planted jumps.
    rnd = random.Random(7)
    history, incoming, planted = [], [], set()
    price = 100.0
    for i in range(400):
        o = price
        c = o * math.exp(rnd.gauss(0, 0.001))
        row = candle(i, open=o, close=c, high=max(o, c) * 1.0005, low=min(o, c) * 0.9995,
                   volume=1000 * math.exp(rnd.gauss(0, 0.1)))
        price = c
        (history if i < 300 else incoming).append(row)
    for i in (320, 350, 390):
        r = incoming[i - 300]
        incoming[i - 300] = dict(r, close=r["open"] * 1.05, high=r["open"] * 1.06, volume=r["volume"] * 50)
        planted.add(r["open_time"])
    model = A.fit(candles(spark, *history))
    scored = A.score(candles(spark, *incoming), model).collect()
    flagged = {r["open_time"].replace(tzinfo=None) for r in scored if r["is_anomaly"]}
    planted = {t.astimezone().replace(tzinfo=None) for t in planted}
    assert planted <= flagged
    assert len(flagged - planted) <= 2
