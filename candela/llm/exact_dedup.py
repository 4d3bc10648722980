"""Exact deduplication with disk-backed streaming state.

Documents arrive as a stream of (digest, id, locator). The state keeps, for each
digest and without expiry, the largest id seen, where that row's content
stands (file and row), and how many rows had it; it lives in RocksDB on the
executors' disks and in the shared checkpoint folder, not in memory. A digest
only proposes copies: texts whose digest was met before are read again and
compared in full.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candela.llm.common import keep_possible, without
from candela.plans.workspace import Workspace

#: State on disk; without fallocate, which reserves 4 MB for each partition's state, however small.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
LOCATOR = "concat(_metadata.file_path, '#', _metadata.row_index)"


def sha256_of(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def located(documents: DataFrame, work: Workspace) -> DataFrame:
    """``documents`` with ``_locator``, the file and row where each row stands;
    rows that don't come straight from Parquet files are written first."""
    try:
        return documents.withColumn("_locator", F.expr(LOCATOR))
    except AnalysisException:
        return work.land(documents, "documents").withColumn("_locator", F.expr(LOCATOR))


def _stored(arrivals: DataFrame, folder: str, work: Workspace, files_per_batch: int) -> DataFrame:
    """Runs the stream over the arrival files and returns the state it leaves: one row for each digest."""
    spark = arrivals.sparkSession
    before = {key: spark.conf.get(key, None) for key in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        seen = spark.readStream.schema(arrivals.schema).option("maxFilesPerTrigger", files_per_batch).parquet(folder).groupBy(
            "text_sha256").agg(F.max(F.struct("doc_id", "_locator")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
        stream = seen.writeStream.outputMode("update").format("noop").option(
            "checkpointLocation", work.path("state")).trigger(availableNow=True).start()
        stream.awaitTermination()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    state = spark.read.format("statestore").load(work.path("state"))
    keep, size = state.schema["value"].dataType.names
    return state.select("key.text_sha256", F.col(f"value.{keep}").alias("keep"), F.col(f"value.{size}").alias("group_size"))


def find_copies(documents: DataFrame, digest=sha256_of, files_per_batch: int = 1000) -> DataFrame:
    """One row for each document: doc_id, keep_id, group_size, kept,
    text_sha256, and its ``_locator``.

    Texts are equal when identical without any change; null counts as empty.
    Of equal texts the row with the largest doc_id is kept (a null id is the
    smallest; of fully repeated rows the one with the greatest locator).
    ``digest`` only proposes copies, so a weak one changes no result except
    that column.
    """
    work = Workspace(documents.sparkSession, "exact-dedup")
    text = F.coalesce("text", F.lit(""))
    rows = located(documents, work).select("doc_id", text.alias("text"), "_locator", digest(text).alias("text_sha256"))
    arrivals = work.land(rows.drop("text"), "arrivals")
    state = work.land(_stored(arrivals, work.path("arrivals"), work, files_per_batch), "kept")
    hits = state.where("group_size > 1").select(F.xxhash64("text_sha256").alias("hit"))
    again = keep_possible(rows.withColumn("_hash", F.xxhash64("text_sha256")), "_hash", hits, "hit")
    texts = again.groupBy("text_sha256", "text").agg(F.count(F.lit(1)).alias("n"))
    unequal = texts.groupBy("text_sha256").agg(F.count(F.lit(1)).alias("texts")).where("texts > 1").select("text_sha256")
    unequal = work.land(unequal, "unequal")
    decided = arrivals.join(state, "text_sha256")
    if not unequal.isEmpty():  # different texts with one digest: these are grouped by their full text
        clash = rows.join(unequal, "text_sha256")
        exact = clash.groupBy("text").agg(F.max(F.struct("doc_id", "_locator")).alias("keep"), F.count(F.lit(1)).alias("group_size"))
        decided = decided.join(unequal, "text_sha256", "left_anti").unionByName(clash.join(exact, "text").drop("text"))
    return decided.select("doc_id", F.col("keep.doc_id").alias("keep_id"), "group_size",
                          (F.col("_locator") == F.col("keep._locator")).alias("kept"), "text_sha256", "_locator")


def drop_copies(documents: DataFrame) -> DataFrame:
    """``documents`` without the rows that are copies of a kept one; all columns stay."""
    work = Workspace(documents.sparkSession, "exact-dedup-rows")
    rows = located(documents, work)
    copies = find_copies(rows.drop("_locator")).where(~F.col("kept")).select("_locator")
    return without(rows, "_locator", work.land(copies, "copies")).select(*documents.columns)
