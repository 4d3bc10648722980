"""Helpers shared by the corpus operators: zero-copy access to Arrow text,
word hashing, row numbering without a single-task window, and fixed-size
membership filters."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Text bytes that one vectorised step works on; its arrays take about 8 times 8 bytes for each.
SLICE_BYTES = 1 << 20


def text_buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column without nulls, and the n + 1 offsets of its rows."""
    column = column.cast(pa.large_binary())
    _, offsets, data = column.buffers()
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    return data, offsets - offsets[0]


def text_slices(column: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) of runs of whole rows of about
    ``slice_bytes``; a longer text makes a run of its own."""
    data, offsets = text_buffer(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        end = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        end = min(max(end, first + 1), rows)
        yield first, end, data[offsets[first] : offsets[end]], offsets[first : end + 1] - offsets[first]
        first = end


_ODD = np.uint64(0x9E3779B97F4A7C15)
_ODD_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: A random 64-bit value for each byte; A to Z count as a to z.
_BYTE = np.random.default_rng(7).integers(0, 1 << 64, 256, np.uint64)
_BYTE_LOWER = _BYTE.copy()
_BYTE_LOWER[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_powers: dict[str, np.ndarray] = {}


def _power(base: np.uint64, n: int) -> np.ndarray:
    key = str(base)
    if key not in _powers or len(_powers[key]) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        _powers[key] = np.multiply.accumulate(steps)
    return _powers[key][:n]


def mix64(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits (one-to-one)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = _SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``word_hashes`` with each word's first and last byte. ``between`` marks the bytes that separate words."""
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    solid = ~between[data]
    edge = np.zeros(n + 1, bool)  # between two bytes of different rows
    edge[offsets] = True
    opens, closes = solid.copy(), solid.copy()
    opens[1:] &= ~solid[:-1] | edge[1:-1]
    closes[:-1] &= ~solid[1:] | edge[1:-1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes)
    sums = np.cumsum(_BYTE_LOWER[data] * _power(_ODD, n))
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix64((sums[ends] - before) * _power(_ODD_INVERSE, n)[starts] + (ends - starts + 1).astype(np.uint64))
    return hashes, starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word (run of bytes other than ASCII white
    space, A-Z lower-cased), and for each row the index of its first word,
    with the number of words at the end."""
    hashes, _, _, first = word_spans(data, offsets)
    return hashes, first


def number_rows(df: DataFrame, keys: list[str], order: list[Column], name: str, buckets: int | None = None, stretch: Column | None = None) -> DataFrame:
    """Adds ``name``: 0, 1, 2, ... within each group of equal ``keys``.

    A group is dealt over buckets by a hash of ``order``, numbered within
    each, and shifted by the sizes of the buckets before, so a group with a
    third of all rows is still numbered by many tasks. ``df`` is read twice
    and should be cheap to read (a written table). Rows equal in all of
    ``order`` may swap numbers. Numbers follow ``order`` within a bucket only, or
    throughout if ``stretch`` gives the buckets: a value that never falls along ``order``.
    """
    spark = df.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(*order), F.lit(buckets)) if stretch is None else stretch)
    by_bucket = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    shifts = dealt.groupBy(*keys, "_bucket").count().select(
        *[F.col(k).alias(f"_key_{k}") for k in keys], F.col("_bucket").alias("_of"),
        F.coalesce(F.sum("count").over(by_bucket), F.lit(0)).alias("_shift"))
    within = dealt.withColumn("_row", F.row_number().over(Window.partitionBy(*keys, "_bucket").orderBy(*order)))
    same = F.col("_bucket") == F.col("_of")
    for k in keys:
        same &= F.col(k).eqNullSafe(F.col(f"_key_{k}"))
    return within.join(shifts, same).withColumn(name, F.col("_row") - 1 + F.col("_shift")).drop(
        "_bucket", "_of", "_shift", "_row", *[f"_key_{k}" for k in keys])


def hash_bitmaps(keys: DataFrame, column: str, bits: int) -> DataFrame:
    """(bucket, bitmap): the top ``bits`` bits of each 64-bit hash, marked in bitmaps of 32,768 bits."""
    place = F.shiftrightunsigned(F.col(column), 64 - bits) + 1  # Spark's bitmaps count from 1
    return keys.where(F.col(column).isNotNull()).groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap"))


def mark_possible(df: DataFrame, column: str, keys: DataFrame, key: str, name: str, bits: int = 24) -> DataFrame:
    """``df`` with boolean ``name``: true where the hash ``column`` is among
    ``keys``, and for few other rows. What is broadcast holds 2 ** bits bits at most."""
    place = F.shiftrightunsigned(F.col(column), 64 - bits) + 1
    byte = F.conv(F.hex(F.expr("substring(_bitmap, cast(_at div 8 as int) + 1, 1)")), 16, 10).cast("int")
    marked = F.expr("shiftright(_byte, cast(_at % 8 as int)) & 1") == 1
    bitmaps = hash_bitmaps(keys, key, bits).select(F.col("bucket").alias("_bucket"), F.col("bitmap").alias("_bitmap"))
    return df.withColumn("_at", F.bitmap_bit_position(place)).withColumn("_bucket", F.bitmap_bucket_number(place)).join(
        F.broadcast(bitmaps), "_bucket", "left").withColumn("_byte", byte).withColumn(name, F.coalesce(marked, F.lit(False))).select(*df.columns, name)


def keep_possible(df: DataFrame, column: str, keys: DataFrame, key: str, bits: int = 24) -> DataFrame:
    """The rows of ``df`` whose hash ``column`` may be among ``keys``: all that are, and few others."""
    return mark_possible(df, column, keys, key, "_possible", bits).where("_possible").drop("_possible")


def without(df: DataFrame, column: str, dropped: DataFrame) -> DataFrame:
    """``df`` without the rows whose ``column`` is in ``dropped`` (one column of
    that name). Only rows that may be dropped are shuffled; ``df`` is read twice."""
    keys = dropped.select(F.xxhash64(column).alias("_key"))
    marked = mark_possible(df.withColumn("_key", F.xxhash64(column)), "_key", keys, "_key", "_maybe").drop("_key")
    return marked.where("not _maybe").drop("_maybe").union(marked.where("_maybe").drop("_maybe").join(dropped, column, "left_anti").select(*df.columns))


class HashFilter:
    """A fixed-size bitmap of 64-bit hashes: everything added is found again,
    and few others are while the bitmap is sparse.

    Spark builds it (one small binary per 32,768 bits), so the driver and a
    broadcast hold at most 2 ** bits / 8 bytes, however many hashes went in.
    """

    def __init__(self, keys: DataFrame, column: str, bits: int = 24):
        self.bits = bits
        words = np.zeros(max((1 << bits) // 8, 4096), np.uint8)
        for bucket, bitmap in hash_bitmaps(keys, column, bits).collect():
            at = (bucket - 1) * 4096
            words[at : at + len(bitmap)] |= np.frombuffer(bytes(bitmap), np.uint8)
        self.words = words

    def may_have(self, hashes: np.ndarray) -> np.ndarray:
        place = hashes.astype(np.uint64, copy=False) >> np.uint64(64 - self.bits)
        return (self.words[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def schema_with(df: DataFrame, added: str) -> StructType:
    """The schema of ``df`` followed by the fields of a DDL string."""
    return StructType([*df.schema.fields, *StructType.fromDDL(added).fields])


def documents(spark: SparkSession, folder: str, table: str = "documents") -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def id_crc(column: str = "doc_id") -> Column:
    """CRC-32 of an id's decimal text: a fixed way to deal rows into folds."""
    return F.crc32(F.col(column).cast("string").cast("binary"))
