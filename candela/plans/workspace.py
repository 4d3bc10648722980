"""Where jobs land intermediate tables, staging folders and progress records.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so any executor can read it and a lost executor
costs a recomputed task, never a lost file. Only when the session has no
checkpoint folder at all (a local run or a test) does a workspace make one.
"""

from __future__ import annotations

import contextlib
import logging
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; sets a fresh local one only when a
    local session has none. On a cluster a folder that every machine shares
    must be set, as executors can't see each other's disks."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="candela-checkpoints-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
        sc.setCheckpointDir(root)
        root = sc.getCheckpointDir() or root
    return root.rstrip("/")


class Workspace:
    """A folder of one job run under the checkpoint root."""

    def __init__(self, spark: SparkSession, job: str, run_id: str | None = None):
        self.spark = spark
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.root = f"{checkpoint_root(spark)}/candela/{job}-{self.run_id}"
        self._landed: set[str] = set()

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def land(self, df: DataFrame, name: str, partition_by: list[str] | None = None, **options: str | int) -> DataFrame:
        """Write ``df`` once as Parquet and read it back, cutting its lineage:
        later actions read the landed files instead of recomputing. The files that its
        shuffles left on the executors' disks go at once, as nothing reads them again.
        ``options`` are those of Spark's Parquet writer."""
        path = self.path(name)
        writer = df.write.mode("overwrite").options(**options)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        with setting(self.spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true"):
            writer.parquet(path)
        self._landed.add(name)
        return self.spark.read.schema(df.schema).parquet(path)

    def drop(self, *names: str) -> None:
        """Delete tables that this workspace has landed, after their last use."""
        for name in names:
            self._landed.remove(name)
            remove_own_folder(self.spark, self.path(name))

    def read(self, name: str, schema) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self.path(name))


@contextlib.contextmanager
def setting(spark: SparkSession, key: str, value: str):
    """The session setting ``key`` is ``value`` for a while."""
    before = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, before)


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of ``path`` and the path object, via the JVM."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def mark_done(spark: SparkSession, path: str) -> None:
    """Leave the ``_SUCCESS`` file that tells that all of a folder has been written."""
    fs, jpath = hadoop_fs(spark, f"{path}/_SUCCESS")
    fs.create(jpath, True).close()


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging); never called on a path
    that came from an argument or the data."""
    fs, jpath = hadoop_fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
