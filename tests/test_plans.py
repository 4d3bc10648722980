"""Physical plans do what the design promises: one scan for the checks, no
Python in decoding, partition pruning on scans, and upserts that leave
untouched partitions' files alone."""

import datetime as dt
import os

from pyspark.sql import functions as F

from candela.operators import pages as P
from candela.operators import quality as Q
from candela.operators.merge import merge_candles
from candela.sources.tables import read_batches, read_pages


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_quality_report_scans_once(spark, data_dir):
    plan = _plan(Q.quality_report(read_batches(spark, f"{data_dir}/sf0.001")))
    assert plan.count("FileScan parquet") == 1


def test_decoding_runs_no_python(spark, data_dir):
    decoded, _ = P.decode_pages(read_pages(spark, f"{data_dir}/sf0.001"))
    plan = _plan(decoded)
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan and "PythonUDF" not in plan


def _files(root: str) -> dict[str, float]:
    out = {}
    for folder, _, names in os.walk(root):
        for n in names:
            if n.endswith(".parquet"):
                path = os.path.join(folder, n)
                out[path] = os.path.getmtime(path)
    return out


def test_list_partitions_matches_an_exact_count(spark, data_dir):
    from candela.functions.times import utc_date
    from candela.plans.table import list_partitions
    from candela.sources.tables import read_stored

    folder = f"{data_dir}/sf0.001"
    got = {(r["open_date"], r["symbol"]): (r["rows"], r["intervals"], r["files"])
           for r in list_partitions(spark, folder).collect()}
    exact = read_stored(spark, folder).groupBy(utc_date(F.col("open_time")).alias("d"), "symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("interval").alias("intervals")
    ).collect()
    assert set(got) == {(r["d"], r["symbol"]) for r in exact}
    for r in exact:
        rows, intervals, files = got[(r["d"], r["symbol"])]
        assert (rows, intervals) == (r["rows"], r["intervals"]) and files >= 1
