"""Quality classifier: kernel ridge regression on document statistics.

Each document gives about two dozen statistics of its characters, words and lines.  Random Fourier
features turn them into a space whose inner products approximate a Gaussian kernel, where
ridge regression is a linear system of fixed size.  Every partition adds up its share of the normal
equations and Spark sums the shares.  The rows fall into folds with sums of
their own, so a model without a fold is the total less that fold; the scores such models give their missing
fold calibrate the final one.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.calibration import Calibration, isotonic
from leaguelens.llm.common import clean_labels, held_out, text_of, written

THRESHOLD = 0.7
FEATURES = 256
RIDGE = 1e-3
FOLDS = 4
# At most about so many labelled rows are fitted, picked by a hash of their id, in so many tasks.
FIT_ROWS = 200_000
FIT_TASKS = 16
SEED = 17

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz", b"0123456789", b"#*$%&<>", b"|", b"!?", b".,;:", b"@/\\=_", b"\"'()[]{}", b"\n", b"\t\r\v\f"]
_BYTE_CLASS = np.zeros((256, len(_CLASSES) + 1))
for _i, _bytes in enumerate(_CLASSES):
    _BYTE_CLASS[list(_bytes), _i] = 1
_BYTE_CLASS[128:, -1] = 1


def statistics(text: str, packer: zstandard.ZstdCompressor) -> list[float]:
    """The statistics of one text; all finite, also for an empty one."""
    body = text.encode()
    words, size = body.split(), max(1, len(body))
    n = max(1, len(words))
    shares = np.bincount(np.frombuffer(body, np.uint8), minlength=256) @ _BYTE_CLASS / size
    seen, lines = Counter(words), [x for x in body.split(b"\n") if x]
    lengths = np.fromiter(map(len, words), np.float64, len(words)) if words else np.zeros(1)
    tops = seen.most_common(3)
    return [
        *np.sqrt(shares).tolist(),
        math.log1p(len(words)),
        float(lengths.mean()),
        float(lengths.std()),
        math.log1p(len(seen)) / math.log1p(n),
        tops[0][1] / n if tops else 1.0,
        sum(c for _, c in tops) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        len(set(lines)) / max(1, len(lines)),
        math.log1p(n / max(1, len(lines))),
        math.log(size / len(packer.compress(body))) if body else 0.0,
        sum(map(bytes.isupper, words)) / n,
        sum(map(bytes.isalpha, words)) / n,
    ]


def document_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``stats`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            stats = [statistics(t.as_py(), packer) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(stats, pa.list_(pa.float32()))], ["doc_id", "stats"])

    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(run, "doc_id long, stats array<float>")


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1).astype(np.float64)


class Kernel(NamedTuple):
    """Random Fourier features over standardised statistics."""

    mean: np.ndarray
    scale: np.ndarray
    waves: np.ndarray
    shifts: np.ndarray

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        z = np.clip((stats - self.mean) / self.scale, -6, 6)
        return np.hstack([np.ones((len(z), 1)), np.cos(z @ self.waves + self.shifts) * math.sqrt(2 / len(self.shifts))])


class QualityModel(NamedTuple):
    kernel: Kernel
    weights: np.ndarray
    calibration: Calibration

    def score(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(self.calibration(self.kernel(stats) @ self.weights), 0, 1)


def _kernel(rows: DataFrame, features: int) -> Kernel:
    moments = rows.select(F.posexplode("stats")).groupBy("pos").agg(F.avg("col"), F.stddev_pop("col")).orderBy("pos").collect()
    mean, scale = np.array([r[1] for r in moments]), np.array([r[2] for r in moments])
    rng = np.random.default_rng(SEED)
    waves = rng.normal(size=(len(mean), features)) / math.sqrt(max(1, len(mean)))
    return Kernel(mean, np.maximum(scale, 1e-3), waves, rng.uniform(0, 2 * math.pi, features))


def _normal_equations(rows: DataFrame, kernel: Kernel) -> np.ndarray:
    """For each fold, the products of the columns (features, label) with each other, summed over the rows."""
    size = len(kernel.shifts) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((FOLDS, size, size))
        for batch in batches:
            if len(batch):
                both = np.hstack([kernel(_matrix(batch.column(0))), batch.column(1).to_numpy()[:, None]])
                fold = batch.column(2).to_numpy()
                for k in range(FOLDS):
                    sums[k] += both[fold == k].T @ both[fold == k]
        row = np.arange(FOLDS * size, dtype=np.int32)
        yield pa.RecordBatch.from_arrays([pa.array(row), pa.array(list(sums.reshape(-1, size)))], ["row", "part"])

    parts = rows.select("stats", "label", "fold").mapInArrow(run, "row int, part array<double>")
    # one part from each of the FIT_TASKS tasks
    total = F.aggregate(F.collect_list("part"), F.array_repeat(F.lit(0.0), size), lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    summed = parts.groupBy("row").agg(total.alias("total")).orderBy("row").collect()
    return np.array([r[1] for r in summed]).reshape(FOLDS, size, size)


def _solve(sums: np.ndarray, ridge: float) -> np.ndarray:
    a, b = sums[:-1, :-1], sums[:-1, -1]
    penalty = ridge * max(1.0, a[0, 0]) * np.eye(len(a)) / len(a) * 10
    penalty[0, 0] = 1e-9
    return np.linalg.solve(a + penalty, b)


def fit_quality(stats: DataFrame, labels: DataFrame, label: str = "quality", features: int = FEATURES, ridge: float = RIDGE) -> QualityModel | None:
    """Fit on the labelled rows of ``stats`` that aren't held out; None if there are none."""
    known = stats.where(~held_out()).join(clean_labels(labels, label), "doc_id")
    share = min(1.0, FIT_ROWS / max(1, known.count()))
    picked = F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(1_000_000)) < share * 1_000_000
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int")
    rows = written(known.where(picked).select("stats", "label", fold.alias("fold")).repartition(FIT_TASKS), "labelled-stats")
    kernel = _kernel(rows, features)
    if not len(kernel.mean):
        return None
    sums = _normal_equations(rows, kernel)
    total = sums.sum(axis=0)
    apart = np.array([_solve(total - s, ridge) for s in sums])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = (kernel(_matrix(batch.column(0))) * apart[batch.column(2).to_numpy()]).sum(axis=1)
            step = np.round(np.clip(raw, -1, 2) * 500).astype(np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(step), batch.column(1)], ["step", "label"])

    steps = rows.mapInArrow(run, "step int, label double").groupBy("step").agg(F.count(F.lit(1)), F.sum("label")).collect()
    x, n, positives = np.array(steps, dtype=np.float64).T
    return QualityModel(kernel, _solve(total, ridge), isotonic(x / 500, n, positives))


def _score(model: QualityModel | None, stats: np.ndarray) -> np.ndarray:
    return np.full(len(stats), 0.5) if model is None else model.score(stats)


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for quality, having learnt from labelled documents that aren't held out.

    Only the text is scored.  NULL texts count as empty, repeated rows each get their row, and without any usable
    label every score is 0.5.

    Columns: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of ``THRESHOLD`` on).
    """
    stats = written(document_statistics(docs), "document-stats")
    model = fit_quality(stats, labels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_score(model, _matrix(batch.column(1))))], ["doc_id", "score"])

    scored = stats.mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` without the rows that score under ``THRESHOLD``; columns unchanged.  Without usable labels all rows stay."""
    model = fit_quality(written(document_statistics(docs), "document-stats"), labels)
    if model is None:
        return docs

    @F.pandas_udf("boolean")
    def good(texts: pd.Series) -> pd.Series:
        packer = zstandard.ZstdCompressor(level=1)
        stats = np.array([statistics(t, packer) for t in texts], dtype=np.float32)
        return pd.Series(model.score(stats.astype(np.float64)) >= THRESHOLD) if len(stats) else pd.Series([], dtype=bool)

    return docs.where(good(text_of()))
