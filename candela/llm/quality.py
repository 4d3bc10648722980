"""A text quality classifier of learned subword embeddings.

A document is the average of the vectors of its words and of its byte n-grams,
each looked up by hash; a softmax over that average gives the class. Vectors
and softmax are trained together by stochastic gradient descent in numpy on a
bounded sample of labelled documents. As everything after training is linear,
scoring needs one number for each hash bucket, and reads whole texts at
the speed of a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.llm.common import schema_with, text_slices, word_hashes

NGRAMS = (2, 3, 4)
#: Features are hashed into 2 ** BITS buckets.
BITS = 17
_MIX = np.uint32(0x9E3779B1)
#: Parts in which the features of labelled texts reach the driver, so that Spark never holds all of them there.
_PARTS = 16


def feature_buckets(data: np.ndarray, offsets: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For words and for each n-gram length: the bucket of every feature in the
    slice, and each row's first and end feature."""
    words, first = word_hashes(data, offsets)
    yield (words >> np.uint64(64 - bits)).astype(np.int32), first[:-1], first[1:]
    rolled = data.astype(np.uint32) + np.uint32(1)
    for n in range(2, max(NGRAMS) + 1):
        if len(data) < n:
            return
        rolled = rolled[:-1] * _MIX + data[n - 1 :]
        if n in NGRAMS:
            buckets = ((rolled ^ (rolled >> np.uint32(15))) * _MIX + np.uint32(n)) * _MIX >> np.uint32(32 - bits)
            yield buckets.view(np.int32), offsets[:-1].clip(max=len(buckets)), np.maximum(offsets[1:] - n + 1, offsets[:-1]).clip(max=len(buckets))


@dataclass
class QualityModel:
    """``gain[b]`` is what a feature of bucket b adds to the log-odds of class 1."""

    gain: np.ndarray
    bits: int

    def score(self, texts: pa.Array) -> np.ndarray:
        """The probability of class 1 for each text (0.5 for an empty one)."""
        out = np.empty(len(texts))
        for first, end, data, offsets in text_slices(texts):
            total, count = np.zeros(end - first), np.zeros(end - first)
            for buckets, start, stop in feature_buckets(data, offsets, self.bits):
                sums = np.concatenate([[0.0], np.cumsum(self.gain[buckets], dtype=np.float64)])
                total += sums[stop] - sums[start]
                count += stop - start
            out[first:end] = 1 / (1 + np.exp(-(total / np.maximum(count, 1)).clip(-30, 30)))
        return out


def features(texts: list[str], bits: int = BITS) -> list[tuple[np.ndarray, np.ndarray]]:
    """Each whole text's buckets, and their shares of its features."""
    rows = []
    for _, _, data, offsets in (x for t in texts for x in text_slices(pa.array([t]))):
        found = np.concatenate([b for b, _, _ in feature_buckets(data, offsets, bits)])
        buckets, counts = np.unique(found, return_counts=True)
        rows.append((buckets, (counts / max(len(found), 1)).astype(np.float32)))
    return rows


def train(rows: list[tuple[np.ndarray, np.ndarray]], classes: list[int], bits: int = BITS, size: int = 8, epochs: int = 8, rate: float = 20.0,
          seed: int = 0) -> QualityModel:
    """Fits vectors and softmax on the ``features`` of labelled texts (classes 0 and 1). Without
    examples of both classes, every text scores 0.5. Both classes weigh the
    same in total, however rare one is."""
    classes = np.asarray(classes, int)
    share = np.bincount(classes, minlength=2) / max(len(classes), 1)
    if not share[:2].all():
        return QualityModel(np.zeros(1 << bits, np.float32), bits)
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / size, 1 / size, (1 << bits, size)).astype(np.float32)
    out = np.zeros((2, size), np.float32)
    steps, step = epochs * len(rows), 0
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            buckets, part = rows[i]
            now = rate * (1 - step / steps) * min(2.0, 0.5 / share[classes[i]])
            step += 1
            known = vectors[buckets]
            hidden = part @ known
            odds = np.exp((z := out @ hidden) - z.max())
            error = odds / odds.sum()
            error[classes[i]] -= 1
            back = error @ out
            out -= 0.05 * now * np.outer(error, hidden)
            vectors[buckets] = known - now * np.outer(part, back)
    return QualityModel(vectors @ (out[1] - out[0]), bits)


def labelled_features(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 4000) -> DataFrame:
    """(doc_id, _class, _hash, buckets, shares) of at most ``sample_rows`` labelled
    documents, chosen by a hash of their ids, in _PARTS parts. The last two
    columns are the bytes of the arrays that ``features`` gives."""
    chosen = labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull()).select(
        "doc_id", F.col(label).cast("int").alias("_class")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows)
    known = documents.where(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "_class", F.xxhash64("text").alias("_hash"), "text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            buckets, shares = zip(*features(batch.column("text").to_pylist())) if batch.num_rows else ((), ())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], *(pa.array([x.tobytes() for x in part], pa.binary()) for part in (buckets, shares))],
                                             names=["doc_id", "_class", "_hash", "buckets", "shares"])

    found = known.mapInArrow(run, schema_with(known.drop("text"), "buckets binary, shares binary"))
    return found.orderBy("doc_id", "_class", "_hash").limit(sample_rows).repartition(_PARTS)


def fit_quality(documents: DataFrame, labels: DataFrame, label: str = "quality", sample_rows: int = 4000) -> QualityModel:
    """Trains on at most ``sample_rows`` labelled documents, chosen by a hash
    of their ids. Tasks read the whole texts; the driver gets their buckets only,
    one part after the other.

    Labels other than 0 and 1, null ids and null texts are left out. A
    document with several labels counts once for each.
    """
    sample = sorted(labelled_features(documents, labels, label, sample_rows).toLocalIterator(), key=lambda row: row[:3])
    rows = [(np.frombuffer(row["buckets"], np.int32), np.frombuffer(row["shares"], np.float32)) for row in sample]
    return train(rows, [row["_class"] for row in sample])


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with ``score`` (0 to 1, the probability of good quality) and
    ``predicted`` (1 from 0.5 on) for each whole text.

    A null or empty text scores 0.5. Existing columns of these two names are
    replaced; every other column and every row stays.
    """
    kept = documents.drop("score", "predicted")
    shared = documents.sparkSession.sparkContext.broadcast(model)
    schema = schema_with(kept, "score double, predicted int")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = shared.value.score(batch.column("text").fill_null(""))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score), pa.array((score >= 0.5).astype(np.int32))],
                                             names=[*batch.schema.names, "score", "predicted"])

    return kept.mapInArrow(run, schema)
