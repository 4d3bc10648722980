"""Readers for the landing tables, always with an explicit schema.

Each reader takes the folder holding the tables; the file of table ``name`` is
``<folder>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from candela.schema import BATCH_SCHEMA, PAGE_SCHEMA, REQUEST_SCHEMA, TABLE_SCHEMA


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Load requests as users submitted them (``ingest_requests``)."""
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(folder, "ingest_requests"))


def read_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Recorded exchange responses, one row per fetch attempt (``kline_pages``)."""
    return spark.read.schema(PAGE_SCHEMA).parquet(table_path(folder, "kline_pages"))


def read_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Typed candle batches awaiting the quality gate (``kline_batches``)."""
    return spark.read.schema(BATCH_SCHEMA).parquet(table_path(folder, "kline_batches"))


def read_stored(spark: SparkSession, folder: str) -> DataFrame:
    """A snapshot of the candle table's contents (``stored_klines``)."""
    return spark.read.schema(TABLE_SCHEMA).parquet(table_path(folder, "stored_klines"))
