"""Toxicity scores from two Kneser-Ney models of how words are written.

One model learns from toxic, one from ordinary documents.  Each gives a word's letters probabilities, every
letter from the ``CONTEXT`` letters before it.  What a class has rarely or never seen is smoothed by absolute discounting
towards one distribution that both classes share: in how many different contexts a letter follows the
two before it.  A word that neither class knows thus counts for neither.

A document is judged by its most toxic words, since insults are few among ordinary ones: for every word the
two models' log-likelihoods are compared and normalised by the word's length, and the mean of the ``STRONGEST``
differences is calibrated to a probability on documents that the models had not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.calibration import Calibration, isotonic
from leaguelens.llm.common import clean_labels, held_out, text_of, written

THRESHOLD = 0.3
CONTEXT = 5
DISCOUNT = 0.75
# Letters counted for the shared distribution beside those of the class, whatever the context.
BACKOFF = 20
STRONGEST = 3
FOLDS = 3
# Letter sequences are counted by hash, so the models' size is the same for any corpus.
BUCKETS = 1 << 20
_CACHED = 200_000
_ROWS = 256
_WORD = re.compile(r"[^\W\d_]+")
_COUNTS = [f"n{i}" for i in range(2 * FOLDS)]
_PRIME = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> set[str]:
    """The distinct words of a text, in lower case; words are runs of letters."""
    return set(_WORD.findall(text.lower()))


def _bucket(codes: np.ndarray, size: int) -> np.ndarray:
    """For each position, the bucket of the ``size`` letters that end there."""
    value = np.full(len(codes), size, dtype=np.uint64)
    for back in range(size - 1, -1, -1):
        shifted = np.concatenate((np.zeros(back, codes.dtype), codes[: len(codes) - back]))
        value = (value ^ shifted) * _PRIME
        value ^= value >> np.uint64(29)
    return ((value * _PRIME) >> np.uint64(44)).astype(np.int64) % BUCKETS


def _letters(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Code points of all words, each after ``CONTEXT`` starts (0) and before an end (1), and the positions to predict."""
    joined = ("\0" * CONTEXT) + ("\1" + "\0" * CONTEXT).join(words) + "\1"
    codes = np.frombuffer(joined.encode("utf-32-le"), np.uint32).astype(np.uint64)
    return codes, np.flatnonzero(codes != 0)


def _count(texts: DataFrame) -> dict[str, np.ndarray]:
    """Per bucket of letter sequences: its context's and its last three letters' buckets, and counts by fold and class."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2 * FOLDS, BUCKETS), np.int32)
        context, last = np.zeros(BUCKETS, np.int32), np.zeros(BUCKETS, np.int32)
        for batch in batches:
            for words, kind in zip(batch.column(0), batch.column(1).to_pylist()):
                if words.as_py():
                    codes, at = _letters(words.as_py().split(" "))
                    gram = _bucket(codes, CONTEXT + 1)[at]
                    np.add.at(counts[kind], gram, 1)
                    context[gram], last[gram] = _bucket(codes, CONTEXT)[at - 1], _bucket(codes, 3)[at]
        seen = np.flatnonzero(counts.any(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int32)) for x in (seen, context[seen], last[seen], *counts[:, seen])], names)

    names = ["gram", "context", "last", *_COUNTS]
    parts = texts.mapInArrow(run, ", ".join(f"{n} int" for n in names))
    sums = [F.sum(c).cast("int").alias(c) for c in _COUNTS]
    table = parts.groupBy("gram").agg(F.min("context").alias("context"), F.min("last").alias("last"), *sums).toArrow()
    return {n: table.column(n).to_numpy() for n in names}


def compare_classes(grams: dict[str, np.ndarray], toxic: np.ndarray, ordinary: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """By bucket, the log of how much likelier toxic writing is than ordinary: for known sequences (NaN: unknown),
    and for a letter unknown after its context."""
    context, seen = grams["context"], (toxic + ordinary) > 0
    follows = np.bincount(grams["last"][seen], minlength=BUCKETS)
    around = np.bincount(context[seen], weights=follows[grams["last"][seen]], minlength=BUCKETS)
    shared = np.clip((follows[grams["last"]] + 0.1) / (around[context] + 1), 1e-4, 1)
    logs, backoffs = [], []
    for n in (toxic, ordinary):
        total = np.bincount(context, weights=n, minlength=BUCKETS)
        kinds = np.bincount(context, weights=n > 0, minlength=BUCKETS)
        backoff = (DISCOUNT * kinds + BACKOFF) / (total + BACKOFF)
        logs.append(np.log(np.maximum(n - DISCOUNT, 0) / (total[context] + BACKOFF) + backoff[context] * shared))
        backoffs.append(np.log(backoff))
    known = np.full(BUCKETS, np.nan, np.float32)
    known[grams["gram"][seen]] = (logs[0] - logs[1])[seen]
    return known, (backoffs[0] - backoffs[1]).astype(np.float32)


def compare_words(model: tuple[np.ndarray, np.ndarray], words: list[str]) -> np.ndarray:
    """Toxic less ordinary log-likelihood of each word, over the root of its length."""
    known, unseen = model
    codes, at = _letters(words)
    values = known[_bucket(codes, CONTEXT + 1)[at]]
    values = np.where(np.isnan(values), unseen[_bucket(codes, CONTEXT)[at - 1]], values)
    ends = np.flatnonzero(codes[at] == 1)
    sums = np.diff(np.concatenate(([0], np.cumsum(values, dtype=np.float64)[ends])))
    return sums / np.sqrt(np.diff(np.concatenate(([-1], ends))))


def _peak(model: tuple[np.ndarray, np.ndarray], cache: dict[str, float], texts: list[set[str]]) -> np.ndarray:
    """The mean value of the strongest words of each text; missing ones count as 0."""
    new = list(set().union(*texts).difference(cache)) if texts else []
    if new:
        cache.update(zip(new, compare_words(model, new).tolist()))
    out = np.array([sum(nlargest(STRONGEST, map(cache.__getitem__, words))) / STRONGEST for words in texts])
    if len(cache) > _CACHED:
        cache.clear()
    return out


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, few at a time: a document's set of words takes far more memory than its text."""
    for batch in batches:
        for at in range(0, len(batch), _ROWS):
            yield batch.slice(at, _ROWS)


def fit_toxicity(docs: DataFrame, labels: DataFrame, label: str = "toxic") -> tuple[tuple[np.ndarray, np.ndarray], Calibration] | None:
    """Fit on all labelled documents that aren't held out; None unless both classes occur."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [" ".join(sorted(words_of(t.as_py()))) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(words, pa.string())], ["doc_id", "words"])

    read = docs.where(~held_out()).select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(run, "doc_id long, words string")
    fold = F.pmod(F.xxhash64("doc_id", F.lit("fold")), F.lit(FOLDS)).cast("int")
    kind = fold * 2 + F.col("label").cast("int")
    known = written(read.join(clean_labels(labels, label).hint("merge"), "doc_id").select("words", kind.alias("kind")), "labelled-words")
    grams = _count(known)
    counts = np.array([grams[c] for c in _COUNTS], dtype=np.int64).reshape(FOLDS, 2, -1)
    ordinary, toxic = counts.sum(axis=0)
    if not (ordinary.any() and toxic.any()):
        return None
    apart = [compare_classes(grams, toxic - counts[k, 1], ordinary - counts[k, 0]) for k in range(FOLDS)]
    shared = docs.sparkSession.sparkContext.broadcast(apart)

    def steps(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        caches: list[dict[str, float]] = [{} for _ in range(FOLDS)]
        for batch in _slices(batches):
            kinds, words = batch.column(1).to_numpy(), [set(w.as_py().split()) for w in batch.column(0)]
            for k in range(FOLDS):
                mine = np.flatnonzero(kinds // 2 == k)
                peaks = _peak(shared.value[k], caches[k], [words[i] for i in mine])
                step = np.round(np.clip(peaks, -2, 6) * 100).astype(np.int32)
                yield pa.RecordBatch.from_arrays([pa.array(step), pa.array(kinds[mine] % 2)], ["step", "label"])

    table = known.mapInArrow(steps, "step int, label int").groupBy("step").agg(F.count(F.lit(1)), F.sum("label")).collect()
    x, n, positives = np.array(table, dtype=np.float64).T
    return compare_classes(grams, toxic, ordinary), isotonic(x / 100, n, positives)


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document for toxicity, having learnt from labelled documents that aren't held out.

    Only the text is scored.  NULL and empty texts score like a document without any telling word, repeated rows each get their row,
    and unless both classes are labelled every score is 0.

    Columns: ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from a score of ``THRESHOLD`` on).
    """
    fitted = fit_toxicity(docs, labels)
    model = docs.sparkSession.sparkContext.broadcast(fitted and fitted[0])
    calibration = fitted and fitted[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, float] = {}
        for batch in _slices(batches):
            scores = np.zeros(len(batch))
            if calibration is not None:
                scores = np.clip(calibration(_peak(model.value, cache, [words_of(t.as_py()) for t in batch.column(1)])), 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    scored = docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(run, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
