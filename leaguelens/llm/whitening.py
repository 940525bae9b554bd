"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

Vectors are turned into whole numbers, and each distinct one is kept once, packed into blocks of rows.  The centred rows are the
matrix X.  Every step sends one short vector y to all blocks and adds up the squared length of Xy and XᵀXy, so only vectors as long
as an embedding ever reach Spark's driver.  The left vectors u, as long as the table, are never stored: each is Xw for a short w,
and its products with earlier ones follow from sums that are known already.  Both sides are fully
reorthogonalised.  The singular values of the small bidiagonal matrix then give components and deviations.

The steps run through all dimensions, since a shorter run misses equal eigenvalues; the packed blocks are read once a dimension.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.common import written

SCALE = 256
COMPONENTS = 4
_BLOCK_ROWS = 8192
# What is left of a vector after orthogonalisation counts as nothing below this share of its scale.
_NOISE = 1e-11


def whole_numbers(vector: str) -> Column:
    """The entries times ``SCALE``, rounded down; NULL if the vector or an entry is NULL, NaN or infinite."""
    broken = F.exists(vector, lambda c: c.isNull() | c.cast("double").isin(math.inf, -math.inf, math.nan))
    return F.when(~broken, F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE)))


def _pack(distinct: DataFrame) -> DataFrame:
    """The vectors in blocks of bytes, which the many passes read far faster than arrays."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), _BLOCK_ROWS):
                values = batch.column(0).slice(at, _BLOCK_ROWS).flatten().to_numpy().astype("<i8")
                yield pa.RecordBatch.from_arrays([pa.array([values.tobytes()], pa.binary())], ["block"])

    return written(distinct.mapInArrow(run, "block binary"), "vector-blocks")


def _add_up(blocks: DataFrame, size: int, function: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum of ``function`` over all blocks, each an array of ``size`` columns; every task sends one short row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                value = function(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, size)).ravel()
                total = value if total is None else total + value
        if total is not None:
            # text keeps whole numbers of any length and every digit of the others
            yield pa.RecordBatch.from_arrays([pa.array([[repr(v) for v in total.tolist()]])], ["sums"])

    rows = [r.sums for r in blocks.mapInArrow(run, "sums array<string>").collect()]
    number = lambda v: float(v) if set(v) & set(".enf") else int(v)
    return np.array([[number(v) for v in row] for row in rows], dtype=object).sum(axis=0)


def _counts(x: np.ndarray) -> np.ndarray:
    return np.concatenate(([len(x)], x.astype(object).sum(axis=0) if np.abs(x).max() > 1 << 40 else x.sum(axis=0).astype(object)))


def _apart(z: np.ndarray, basis: list[np.ndarray]) -> np.ndarray:
    """``z`` less its part within the orthonormal ``basis``; twice, for full precision."""
    for _ in range(2 if basis else 0):
        b = np.array(basis)
        z = z - b.T @ (b @ z)
    return z


def bidiagonalise(multiply: Callable[[np.ndarray], tuple[float, np.ndarray]], size: int, scale: float) -> tuple[np.ndarray, np.ndarray]:
    """Right vectors V (one a row) and upper bidiagonal B with XVᵀ = UB for some orthonormal U.

    ``multiply(y)`` gives the squared length of Xy, and XᵀXy; ``scale`` is about the length of X.  Where the vectors reached
    so far are closed under X, a new direction starts.
    """
    rng = np.random.default_rng(0)
    fresh = lambda: (lambda z: z / np.linalg.norm(z))(_apart(rng.standard_normal(size), right))
    right: list[np.ndarray] = []
    left: list[np.ndarray] = []  # w of every left vector Xw
    seen: list[np.ndarray] = []  # and its Xᵀu
    b = np.zeros((size, size))
    v, beta = fresh(), 0.0
    for k in range(size):
        right.append(v)
        y = v - beta * left[-1] if left else v
        for _ in range(2 if left else 0):
            y = y - np.array(left).T @ (np.array(seen) @ y)
        squared, image = multiply(y)
        alpha = math.sqrt(max(squared, 0.0))
        if alpha <= _NOISE * scale:
            alpha, w, back = 0.0, np.zeros(size), np.zeros(size)
        else:
            w, back = y / alpha, image / alpha
        left.append(w)
        seen.append(back)
        b[k, k] = alpha
        if k + 1 < size:
            z = _apart(back, right)
            beta = float(np.linalg.norm(z))
            if beta <= _NOISE * scale:
                beta, v = 0.0, fresh()
            else:
                v = _apart(z / beta, right)
                v /= np.linalg.norm(v)
            b[k, k + 1] = beta
    return np.array(right), b


def whiten(vectors: DataFrame, column: str = "embedding", components: int = COMPONENTS) -> DataFrame:
    """Each vector's coordinates on the strongest components of all vectors, scaled to variance 1.

    Rows whose vector is NULL, holds a NULL, NaN or infinite entry, or has another length than most are left out.  The fit takes each
    distinct vector once; repeated rows each get their coordinates.  Components without variance are left out, so an empty table,
    one distinct vector or vectors without entries give an empty result.

    Columns: ``vec_id``, ``component`` (from 1, by falling variance), ``n`` (distinct vectors), ``deviation`` (exact sum over dimensions of (n x - S)²,
    S their sum; NULL beyond a long), ``whitened``, ``explained`` (the component's share of all variance) and ``identity_error``
    (how far the whitened coordinates' covariance is from the identity, at most).
    """
    rows = vectors.select(F.col("vec_id").cast("long"), whole_numbers(column).alias("x")).where("x IS NOT NULL")
    lengths = rows.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    size = lengths["size"] if lengths else 0
    rows = rows.where(F.size("x") == size)
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not size:
        return rows.sparkSession.createDataFrame([], schema)
    blocks = _pack(rows.select("x").distinct())
    n, *sums = (int(v) for v in _add_up(blocks, size, _counts))
    mean = np.array([s / n for s in sums])
    total = float(_add_up(blocks, size, lambda x: np.array([((x - mean) ** 2).sum()]))[0])

    def multiply(y: np.ndarray) -> tuple[float, np.ndarray]:
        def part(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            u = centred @ y
            return np.concatenate(([u @ u], u @ centred))

        squared, *image = _add_up(blocks, size, part)
        return float(squared), np.array(image, dtype=float)

    right, b = bidiagonalise(multiply, size, math.sqrt(total)) if total else (np.eye(size), np.zeros((size, size)))
    _, deviations, turned = np.linalg.svd(b)
    values = deviations**2 / n
    kept = [k for k in range(min(components, size)) if deviations[k] > _NOISE * math.sqrt(total)]
    if not kept:
        return rows.sparkSession.createDataFrame([], schema)
    directions = (turned[kept] @ right).T
    scaled = directions / np.linalg.norm(directions, axis=0) / np.sqrt(values[kept])
    covariance = _add_up(blocks, size, lambda x: (lambda z: z.T @ z)((x - mean) @ scaled)).astype(float).reshape(len(kept), -1) / n
    error = float(np.abs(covariance - np.eye(len(kept))).max())
    explained = values[kept] * n / total
    exact_sums, largest = np.array(sums, dtype=object), max(map(abs, sums))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = batch.column(1).flatten().to_numpy().reshape(-1, size)
            if len(x):
                # whole numbers of any length where a long could overflow
                exact = size * (n * int(np.abs(x).max()) + largest) ** 2 < 1 << 63
                apart = n * x - exact_sums.astype(np.int64) if exact else n * x.astype(object) - exact_sums
                deviation = [v if v < 1 << 63 else None for v in (apart**2).sum(axis=1).tolist()]
                k, repeat = len(kept), np.repeat(np.arange(len(x)), len(kept))
                columns = [
                    batch.column(0).take(pa.array(repeat)),
                    pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(repeat), n)),
                    pa.array(deviation, pa.int64()).take(pa.array(repeat)),
                    pa.array(((x - mean) @ scaled).ravel()),
                    pa.array(np.tile(explained, len(x))),
                    pa.array(np.full(len(repeat), error)),
                ]
                yield pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in schema.split(", ")])

    return rows.mapInArrow(run, schema)
