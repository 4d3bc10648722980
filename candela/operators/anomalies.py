"""Abnormal candle moves, scored against a model learned per series.

The model of a series (symbol, interval) is the mean and standard deviation
of three features over its stored history:

* ``ret``: log return of the candle, ln(close / open);
* ``range``: log of the high-low range, ln(high / low);
* ``vol``: log volume, ln(1 + volume).

Fitting is one grouped aggregate (partial sums per task, so a hot series costs
one row per task), and scoring is a join of incoming candles with one model
row per series. A candle's score is its largest absolute z-score; it is an
anomaly when the score passes the threshold and its series has enough
history to trust the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.schema import SERIES

FEATURES = ["ret", "range", "vol"]

# Scores above this many standard deviations are anomalies.
DEFAULT_THRESHOLD = 4.0

# A series needs this many stored candles before its model is trusted.
MIN_HISTORY = 30


def _valid_prices() -> Column:
    cols = [F.col(c) for c in ("open", "high", "low", "close")]
    positive = cols[0] > 0
    for c in cols[1:]:
        positive = positive & (c > 0)
    finite = ~(F.isnan("open") | F.isnan("high") | F.isnan("low") | F.isnan("close") | F.isnan("volume"))
    return F.coalesce(positive & finite & (F.col("volume") >= 0) & (F.col("high") >= F.col("low")), F.lit(False))


def features(candles: DataFrame) -> DataFrame:
    """Rows with positive finite prices and non-negative volume, with the
    three features added."""
    return candles.where(_valid_prices()).withColumns(
        {
            "ret": F.log(F.col("close") / F.col("open")),
            "range": F.log(F.col("high") / F.col("low")),
            "vol": F.log1p(F.col("volume")),
        }
    )


def fit(history: DataFrame) -> DataFrame:
    """One model row per series: history size and mean and standard
    deviation of each feature."""
    aggs = [F.count(F.lit(1)).alias("history")]
    for f in FEATURES:
        aggs += [F.avg(f).alias(f"{f}_mean"), F.stddev_samp(f).alias(f"{f}_sd")]
    return features(history).groupBy(*SERIES).agg(*aggs)


def score(incoming: DataFrame, model: DataFrame, threshold: float = DEFAULT_THRESHOLD,
          min_history: int = MIN_HISTORY) -> DataFrame:
    """Z-scores of each incoming candle against its series' model.

    Candles whose prices cannot be scored (null, NaN, non-positive) are left
    out; candles whose series has no model or too little history get a null
    score and are not anomalies."""
    scored = features(incoming).join(model, SERIES, "left")
    zs = {}
    for f in FEATURES:
        sd = F.col(f"{f}_sd")
        zs[f"{f}_z"] = F.when(sd > 0, (F.col(f) - F.col(f"{f}_mean")) / sd)
    scored = scored.withColumns(zs)
    trusted = F.coalesce(F.col("history") >= min_history, F.lit(False))
    top = F.greatest(*[F.abs(F.col(f"{f}_z")) for f in FEATURES])
    return scored.withColumn("score", F.when(trusted, top)).withColumn(
        "is_anomaly", F.coalesce(F.col("score") > threshold, F.lit(False))
    )
