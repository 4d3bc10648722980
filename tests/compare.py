"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables.

Rows are compared as multisets after normalizing values: timestamps become
epoch microseconds, dates ISO text, NaN becomes a marker and lists become
tuples. Floats must agree within 1e-9 relative, as sums of doubles taken in
another order may differ in their last bits.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["ingest_requests", "kline_pages", "kline_batches", "stored_klines"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return v
    if isinstance(v, Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return int(v.timestamp() * 1_000_000)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    cols = []
    for f in df.schema.fields:
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            cols.append(F.unix_micros(F.col(f.name).cast("timestamp")).alias(f.name))
        else:
            cols.append(F.col(f.name))
    rows = df.select(*cols).collect()
    return df.columns, [tuple(_norm(x) for x in r) for r in rows]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    return names, [tuple(_norm(x) for x in r) for r in rows]


def _loose_key(row: tuple) -> tuple:
    return tuple((0, f"{v:.6g}") if isinstance(v, float) else (1, repr(v)) for v in row)


def _close_enough(a: list[tuple], b: list[tuple]) -> bool:
    """Rows equal pairwise, floats within 1e-9 relative: sums of doubles
    taken in another order may differ in their last bits."""
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if len(x) != len(y):
            return False
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, float):
                if not math.isclose(u, v, rel_tol=1e-9, abs_tol=1e-12):
                    return False
            elif u != v:
                return False
    return True


def diff(df: DataFrame, con, sql: str, ignore: tuple[str, ...] = ()) -> str | None:
    """None when equal, else a short description of the difference."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(con, sql)
    if [c.lower() for c in s_cols] != [c.lower() for c in d_cols]:
        return f"columns differ: {s_cols} vs {d_cols}"
    keep = [i for i, c in enumerate(s_cols) if c not in ignore]
    s = Counter(tuple(r[i] for i in keep) for r in s_rows)
    d = Counter(tuple(r[i] for i in keep) for r in d_rows)
    if s == d:
        return None
    if _close_enough(sorted(s.elements(), key=_loose_key), sorted(d.elements(), key=_loose_key)):
        return None
    only_s = list((s - d).elements())[:3]
    only_d = list((d - s).elements())[:3]
    return f"rows differ: spark {len(s_rows)} duckdb {len(d_rows)}; only spark {only_s}; only duckdb {only_d}"
