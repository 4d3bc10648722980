"""A session builder with the settings the candle jobs are tuned for."""

from __future__ import annotations

from pyspark.sql import SparkSession


def candle_session(master: str | None = None, app_name: str = "candela", shuffle_partitions: int | None = None,
                   **conf: str) -> SparkSession:
    """Build or get a session with AQE on and the UI off.

    Cluster deployments pass their own master and settings; the session time
    zone does not matter to any job, all of which compute UTC days from
    epoch milliseconds.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.ui.enabled": "false",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf)
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
