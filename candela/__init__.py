"""candela: a Spark-native loader and checker for exchange candle (OHLCV) data.

Load requests become page plans, recorded or fetched pages become typed
candles, the five quality checks gate each batch, and passing candles are
upserted or appended into a table partitioned by UTC day and symbol.
"""

from candela.session import candle_session

__all__ = ["candle_session"]
