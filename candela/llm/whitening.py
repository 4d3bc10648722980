"""Whitening of embeddings by block Golub-Kahan-Lanczos bidiagonalisation.

Vectors are put on a grid of fixed steps first, so sums over any number of them
are exact whole numbers, whatever the order. The distinct vectors are then
stored as blocks of a matrix X. Every step of the bidiagonalisation multiplies
the centred rows of X with a few directions V and the results U with the rows
again, in one pass over the blocks; only these small products leave the tasks.

U has a row for every vector and is never stored: it is X times a small matrix
that the driver keeps, and so are its inner products with earlier U. Both sides
are fully reorthogonalised. The singular values of the small bidiagonal matrix that
results are the deviations, and its right singular vectors give the components.
Several directions are taken at once, so equal deviations are all found.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candela.plans.workspace import Workspace

#: Grid steps in 1, and entries of a stored block of the matrix.
STEPS, BLOCK_ENTRIES = 256, 1 << 18
#: A component is final when the part of its image outside the searched space is smaller than this, relative to the largest deviation.
TOLERANCE = 1e-13
_FITS_LONG = 2**63 - 1


@dataclass
class Whitening:
    """What whitening learned: the number of distinct vectors, their sum in each
    dimension, unit components as columns, the variance along each, the variance in all, and the largest entry by
    which the covariance of the whitened vectors differs from the identity."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total: float
    identity_error: float


def on_grid(embeddings: DataFrame, steps: int = STEPS) -> DataFrame:
    """``embeddings`` (vec_id, embedding) with ``x``, the vector in whole steps of
    1 / ``steps``, rounded down. Vectors that are null or hold null or non-finite entries are left out."""
    finite = F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double")) < float("inf"), F.lit(False)))
    return embeddings.where(finite).select("vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * steps).cast("long")).alias("x"))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """The vectors of a list column as rows; shorter ones end in zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    rows = np.zeros((len(column), width), np.int64)
    rows[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy()
    return rows


def _blocks(vectors: DataFrame, width: int) -> DataFrame:
    """The distinct vectors as (rows, matrix, sums, squares): row-major whole numbers in the fewest bytes that hold them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            every = _matrix(batch.column("x"), width)
            for at in range(0, len(every), max(BLOCK_ENTRIES // width, 1)):
                rows = every[at : at + max(BLOCK_ENTRIES // width, 1)]
                kind = next(k for k in ("<i2", "<i4", "<i8") if rows.min() >= np.iinfo(k).min and rows.max() <= np.iinfo(k).max)
                yield pa.RecordBatch.from_arrays([pa.array([len(rows)], pa.int64()), pa.array([rows.astype(kind).tobytes()]), pa.array([rows.sum(0).tolist()], pa.list_(pa.int64()))],
                                                 names=["rows", "matrix", "sums"])

    return vectors.select("x").distinct().mapInArrow(run, "rows long, matrix binary, sums array<long>")


def _summed(parts: DataFrame) -> np.ndarray:
    """The entrywise sum of the arrays in the column ``part``, added up by Spark."""
    rows = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect()
    return np.array([r["value"] for r in rows])


def _twice(blocks: DataFrame, mean: np.ndarray, directions: np.ndarray) -> np.ndarray:
    """Xᵀ(X V) for the centred rows of X: one pass over the blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros_like(directions)
        for batch in batches:
            for rows, matrix in zip(batch.column("rows").to_pylist(), batch.column("matrix")):
                data = matrix.as_buffer()
                x = np.frombuffer(data, f"<i{data.size // (rows * len(mean))}").reshape(rows, -1) - mean
                u = x @ directions
                total += x.T @ u
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel().tolist()], pa.list_(pa.float64()))], names=["part"])

    return _summed(blocks.select("rows", "matrix").mapInArrow(run, "part array<double>")).reshape(directions.shape)


def _orthonormal(gram: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """(R, Q) for a block P with PᵀP = ``gram``: P Q has orthonormal columns, and P = (P Q) R. Columns without length are left out."""
    values, vectors = np.linalg.eigh((gram + gram.T) / 2)
    kept = values > scale
    root = np.sqrt(values[kept])
    return root[:, None] * vectors[:, kept].T, vectors[:, kept] / root


def _bidiagonalise(blocks: DataFrame, n: int, mean: np.ndarray, k: int, seed: int = 13) -> tuple[np.ndarray, np.ndarray]:
    """The first ``k`` right singular vectors (columns) of the centred rows over the root of ``n``, and their singular values."""
    width, rng = len(mean), np.random.default_rng(seed)
    v = np.linalg.qr(rng.standard_normal((width, min(k, width))))[0]
    every_v, small = np.zeros((width, 0)), np.zeros((0, 0))
    made_by, images = np.zeros((width, 0)), np.zeros((width, 0))  # U = X made_by, and XᵀU
    largest = 0.0
    while True:
        # U's next block: X V less what lies along earlier U
        image = _twice(blocks, mean, v) / n
        largest = max(largest, float(np.abs(image).max()))
        w, along = v.copy(), np.zeros((made_by.shape[1], v.shape[1]))
        for _ in range(2):
            shares = made_by.T @ image
            w, image, along = w - made_by @ shares, image - images @ shares, along + shares
        r, q = _orthonormal(w.T @ image, 1e-14 * largest)
        small = np.block([[small, along], [np.zeros((r.shape[0], small.shape[1])), r]])
        every_v = np.hstack([every_v, v])
        made_by, images = np.hstack([made_by, w @ q]), np.hstack([images, image @ q])
        # V's next block: XᵀU less what lies along earlier V
        rest = image @ q
        for _ in range(2):
            rest = rest - every_v @ (every_v.T @ rest)
        left, values, right = np.linalg.svd(small, full_matrices=False)
        outside = np.linalg.norm(rest @ left[-r.shape[0] :, :k], axis=0) if r.shape[0] else np.zeros(1)
        found = every_v.shape[1]
        if found == width or (found > k and len(values) and (outside <= TOLERANCE * values[0]).all()):
            return every_v @ right[:k].T, values[:k]
        v, lengths, _ = np.linalg.svd(rest, full_matrices=False)
        v = v[:, lengths > TOLERANCE * np.sqrt(largest)]
        if not v.shape[1]:  # the space is closed: look for more outside it
            v = rng.standard_normal((width, min(k, width - found)))
        for _ in range(2):
            v = np.linalg.qr(v - every_v @ (every_v.T @ v))[0]
        v = v[:, : width - found]


def fit_whitening(vectors: DataFrame, k: int = 4) -> Whitening:
    """Learns up to ``k`` components, by falling variance, from the distinct
    vectors ``x`` of ``on_grid``. Fewer come back if the vectors vary in fewer directions.
    Vectors shorter than the longest count as ending in zeros."""
    work = Workspace(vectors.sparkSession, "whitening")
    width = vectors.agg(F.max(F.size("x"))).first()[0] or 0
    if not width:
        return Whitening(0, np.zeros(0), np.zeros((0, 0)), np.zeros(0), 0.0, 0.0)
    blocks = work.land(_blocks(vectors, width), "blocks")
    n = blocks.agg(F.sum("rows")).first()[0]
    sums = _summed(blocks.select(F.col("sums").cast("array<decimal(38,0)>").alias("part")))
    mean = np.array([float(s) / n for s in sums])
    components, deviations = _bidiagonalise(blocks, n, mean, min(k, width))
    varies = deviations > 1e-9 * max(deviations.max(initial=0), 1e-9)
    components, variances = components[:, varies], deviations[varies] ** 2
    whitened = components / np.sqrt(variances)
    total, error = 0.0, 0.0
    if len(variances):
        total = float(_summed(_spread(blocks, mean))[0]) / n
        error = float(np.abs(whitened.T @ _twice(blocks, mean, whitened) / n - np.eye(len(variances))).max())
    return Whitening(n, np.array([int(s) for s in sums], object), components, variances, total, error)


def _spread(blocks: DataFrame, mean: np.ndarray) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            for rows, matrix in zip(batch.column("rows").to_pylist(), batch.column("matrix")):
                data = matrix.as_buffer()
                total += float(((np.frombuffer(data, f"<i{data.size // (rows * len(mean))}").reshape(rows, -1) - mean) ** 2).sum())
        yield pa.RecordBatch.from_arrays([pa.array([[total]], pa.list_(pa.float64()))], names=["part"])

    return blocks.select("rows", "matrix").mapInArrow(run, "part array<double>")


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """One row for each vector of ``on_grid`` and component: vec_id, component
    (from 1), n, deviation (squared distance from the mean, times n squared: an exact whole number, null
    if it exceeds 64 bits), whitened (the centred vector along the component, with variance 1),
    explained (the component's share of the variance) and identity_error."""
    sums, n, k = model.sums, model.n, len(model.variances)
    mean = np.array([float(s) / n for s in sums]) if n else np.zeros(0)
    directions = model.components / np.sqrt(model.variances)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("x"), len(sums))
            if not len(x) or not k:
                continue
            most = n * int(np.abs(x).max()) + int(np.abs(sums).max())
            # numpy's whole numbers where they are wide enough, else Python's
            apart = n * x - sums.astype(np.int64) if len(sums) * most**2 <= _FITS_LONG else n * x.astype(object) - sums
            deviation = (apart * apart).sum(1).tolist()
            ids = pa.array(np.repeat(np.arange(len(x)), k))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(ids), pa.array(np.tile(np.arange(1, k + 1), len(x)), pa.int32()), pa.array([n] * (k * len(x)), pa.int64()),
                 pa.array([d if d <= _FITS_LONG else None for d in deviation], pa.int64()).take(ids), pa.array(((x - mean) @ directions).ravel()),
                 pa.array(np.tile(model.variances / model.total, len(x))), pa.array([model.identity_error] * (k * len(x)))],
                names=["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.mapInArrow(run, f"vec_id {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double")
