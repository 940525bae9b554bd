"""Encodes texts as SentencePiece tokens and decodes them, also texts too long for one task.

The tokens of a text are the pieces whose scores have the highest sum.  Between two characters that stand next to each
other in no piece every path must pass, so the stretches between such places are solved apart, and frequent ones once.

A giant text is cut into chunks that tasks solve independently.  A piece may cross a cut, so the state at a
cut is how far the piece that crosses it reaches.  Each chunk gives a matrix with the best score from every state at its start to every
state at its end.  Max-plus products of these matrices are associative; a scan over them gives the states on the best
path, and then each chunk finds its own tokens between its two states.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.common import row_key, text_of, written

GIANT = 65_536
CHUNK = 8_192
_CACHED = 300_000
_NEVER = -1e18
# A character without a piece of its own costs this much more than the rarest piece.
_UNKNOWN = 10.0
# Stretches of up to so many characters are solved many at a time.
_SHORT = 40
_BASE, _MIX = np.uint64(0x100000001B3), np.uint64(0x9E3779B97F4A7C15)


def _hashed(codes: np.ndarray) -> np.ndarray:
    """Running hashes of the rows of a matrix of code points, from 0 letters on."""
    out = np.zeros((codes.shape[0], codes.shape[1] + 1), np.uint64)
    for j in range(codes.shape[1]):
        out[:, j + 1] = out[:, j] * _BASE + codes[:, j] + np.uint64(1)
    return out


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of equal length, a row each."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1).astype(np.uint64)


def _slots(hashes: np.ndarray) -> np.ndarray:
    return ((hashes ^ (hashes >> np.uint64(31))) * _MIX) >> np.uint64(42)


def _table(pieces: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Sorted hashes of the pieces, their scores and ids, and which of the 2^22 slots they fill."""
    hashes = np.array([_hashed(_codes([p]))[0, -1] for p in pieces], np.uint64)
    order, filled = np.argsort(hashes), np.zeros(1 << 22, bool)
    filled[_slots(hashes)] = True
    scores, ids = np.array(list(pieces.values())).T
    return hashes[order], scores[order], ids[order].astype(np.int32), filled


def read_vocabulary(path: str) -> dict:
    """The pieces of a SentencePiece model file, with spaces instead of their mark.

    Scores are those of the file; where they are whole numbers, as merge ranks are, the piece of rank r scores -log(r + 2)
    instead, since ranks don't add up.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
    plain = [i for i in ids if not model.is_byte(i)]
    scores = np.array([model.get_score(i) for i in plain])
    if (scores == np.round(scores)).all():
        scores = -np.log(2 + np.argsort(np.argsort(-scores, kind="stable")))
    pieces = {model.id_to_piece(i).replace("▁", " "): (float(s), i) for i, s in zip(plain, scores)}
    # A stretch starts at each space after another character and around line breaks, unless some piece has them inside.
    split = r"\n| *[^ \n]+| +" if not any(re.search("[^ ] |\n", p) for p in pieces) else r"(?s).+"
    return {
        "pieces": pieces,
        "bytes": {int(model.id_to_piece(i)[3:-1], 16): i for i in ids if model.is_byte(i)},
        "longest": max(map(len, pieces)),
        "unknown": float(scores.min()) - _UNKNOWN,
        "split": split,
        "table": _table(pieces),
    }


def _forward(words: dict, text: str, start: int, stop: int) -> tuple[list[float], list[int]]:
    """Best scores from ``start`` to every position, by pieces that begin before ``stop``, and where the last piece begins."""
    pieces, longest = words["pieces"], words["longest"]
    best, back = [_NEVER] * (len(text) + 1), [-1] * (len(text) + 1)
    best[start] = 0.0
    for i in range(start, stop):
        here = best[i]
        if here == _NEVER:
            continue
        if text[i] not in pieces and here + words["unknown"] > best[i + 1]:
            best[i + 1], back[i + 1] = here + words["unknown"], i
        for j in range(i + 1, min(i + longest, len(text)) + 1):
            found = pieces.get(text[i:j])
            if found and here + found[0] > best[j]:
                best[j], back[j] = here + found[0], i
    return best, back


def _path(words: dict, text: str, start: int, end: int, stop: int) -> list[int]:
    """Tokens of the best path from ``start`` to ``end``."""
    _, back = _forward(words, text, start, stop)
    cuts = [end]
    while cuts[-1] > start:
        cuts.append(back[cuts[-1]])
    out: list[int] = []
    for a, b in zip(cuts[:0:-1], cuts[-2::-1]):
        found = words["pieces"].get(text[a:b])
        out += [found[1]] if found else [words["bytes"][x] for x in text[a:b].encode()]
    return out


def _solve_equal(words: dict, parts: list[str]) -> list[bytes | None]:
    """Tokens of stretches of equal length as 32-bit numbers, None where a character has no piece."""
    hashes, scores, ids, filled = words["table"]
    running, size, n = _hashed(_codes(parts)), len(parts[0]), len(parts)
    best, back, token = np.full((size + 1, n), _NEVER), np.zeros((size + 1, n), np.int64), np.zeros((size + 1, n), np.int32)
    best[0] = 0
    for i in range(size):
        power = np.ones(1, np.uint64)
        for j in range(i + 1, min(i + words["longest"], size) + 1):
            power = power * _BASE
            own = running[:, j] - running[:, i] * power
            at = np.flatnonzero(filled[_slots(own)])
            found = np.minimum(np.searchsorted(hashes, own[at]), len(hashes) - 1)
            real = hashes[found] == own[at]
            at, found = at[real], found[real]
            score = best[i, at] + scores[found]
            better = score > best[j, at]
            at, found = at[better], found[better]
            best[j, at], back[j, at], token[j, at] = score[better], i, ids[found]
    place, row, steps = np.full(n, size), np.arange(n), []
    while place.any():
        steps.append(np.where(place > 0, token[place, row], -1))
        place = np.where(place > 0, back[place, row], 0)
    tokens = np.array(steps[::-1]).T
    flat, ends = tokens[tokens >= 0].tobytes(), np.cumsum((tokens >= 0).sum(axis=1)) * 4
    return [flat[a:b] if ok else None for a, b, ok in zip([0, *ends[:-1].tolist()], ends.tolist(), (best[size] > _NEVER / 2).tolist())]


def _encode(words: dict, cache: dict[str, bytes], texts: list[str]) -> pa.Array:
    """The tokens of every text; ``cache`` holds those of stretches met before."""
    if len(cache) > _CACHED:
        cache.clear()
    split = re.compile(words["split"]).findall
    parts = list(map(split, texts))
    lengths: dict[int, list[str]] = {}
    for part in set().union(*parts).difference(cache):
        lengths.setdefault(len(part), []).append(part)
    for size, new in lengths.items():
        cache.update(zip(new, _solve_equal(words, new) if size <= _SHORT else [None] * len(new)))
        for part in new:
            if cache[part] is None:
                cache[part] = np.array(_path(words, part, 0, size, size), np.int32).tobytes()
    found = [b"".join(map(cache.__getitem__, p)) for p in parts]
    offsets = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(found), np.int32)))


def _inner_cuts(words: dict, text: str, stop: int) -> tuple[int, int] | None:
    """The first and last place, from the longest state to ``stop``, that every path passes."""
    starts = [m.start() for m in re.finditer(words["split"], text) if words["longest"] <= m.start() <= stop]
    return (starts[0], starts[-1]) if starts else None


def transfer(words: dict, cache: dict[str, float], text: str, stop: int) -> np.ndarray:
    """Best scores from each state at the start of a chunk of ``stop`` characters to each state at its end; ``text`` goes on behind it."""
    states = words["longest"]
    out, inner = np.full((states, states), _NEVER), _inner_cuts(words, text, stop)
    first, last = inner or (0, 0)

    def to_end(start: int) -> np.ndarray:
        best, _ = _forward(words, text[last:], start - last, stop - last)
        return np.array([*best[stop - last : stop - last + states], *[_NEVER] * states][:states])

    if inner is None:
        for e in range(min(states, stop + 1)):
            out[e] = to_end(e)
        return out
    middle = 0.0
    for part in re.findall(words["split"], text[first:last]):
        if part not in cache:
            cache[part] = _forward(words, part, 0, len(part))[0][-1]
        middle += cache[part]
    tail = to_end(last)
    for e in range(states):
        out[e] = _forward(words, text[:first], e, first)[0][first] + middle + tail
    return np.maximum(out, _NEVER)


def max_plus(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.maximum((a[:, :, None] + b[None, :, :]).max(axis=1), _NEVER)


def boundary_states(matrices: list[np.ndarray]) -> list[int]:
    """The state at every cut on the best path that starts and ends in state 0."""

    def solve(part: list[np.ndarray], enter: int, leave: int) -> list[int]:
        if len(part) == 1:
            return []
        half = len(part) // 2
        left, right = reduce(max_plus, part[:half]), reduce(max_plus, part[half:])
        state = int(np.argmax(left[enter] + right[:, leave]))
        return [*solve(part[:half], enter, state), state, *solve(part[half:], state, leave)]

    return [0, *solve(matrices, 0, 0), 0]


def _encode_giants(rows: DataFrame, words: dict, chunk: int) -> DataFrame:
    """``doc_id`` and ``ids`` of long texts, solved chunk by chunk."""
    ahead = words["longest"]
    last = F.floor((F.length("text") - 1) / chunk).cast("int")
    pieces = rows.select("key", "doc_id", "text", F.explode(F.sequence(F.lit(0), last)).alias("n")).select(
        "key", "doc_id", "n", F.substring("text", F.col("n") * chunk + 1, F.lit(chunk + ahead)).alias("text"), F.least(F.lit(chunk), F.length("text") - F.col("n") * chunk).alias("stop")
    )
    pieces = written(pieces.repartition("key", "n"), "text-chunks")

    def matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, float] = {}
        for batch in batches:
            found = [transfer(words, cache, t, stop).reshape(-1) for t, stop in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist())]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.float64()))], ["key", "n", "scores"])

    def scan(chunks: pd.DataFrame) -> pd.DataFrame:
        chunks = chunks.drop_duplicates("n").sort_values("n")
        states = boundary_states([np.asarray(s).reshape(ahead, ahead) for s in chunks["scores"]])
        return pd.DataFrame({"key": chunks["key"], "n": chunks["n"], "enter": states[:-1], "leave": states[1:]})

    scored = pieces.select("key", "n", "text", "stop").mapInArrow(matrices, "key binary, n int, scores array<double>")
    states = scored.groupBy("key").applyInPandas(scan, "key binary, n int, enter int, leave int")

    def trace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key, doc, n, text, stop, enter, leave = (c.to_pylist() for c in batch.columns)
            ids = [_path(words, t, a, s + b, s) for t, s, a, b in zip(text, stop, enter, leave)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(ids, pa.list_(pa.int32()))], ["key", "doc_id", "n", "ids"])

    traced = pieces.join(states, ["key", "n"]).select("key", "doc_id", "n", "text", "stop", "enter", "leave").mapInArrow(trace, "key binary, doc_id long, n int, ids array<int>")
    whole = traced.groupBy("key", "doc_id").agg(F.array_sort(F.collect_list(F.struct("n", "ids"))).alias("parts"))
    copies = F.size(F.filter("parts", lambda p: p["n"] == 0))
    one = F.filter("parts", lambda p, i: i % copies == 0)
    return whole.select("doc_id", F.explode(F.array_repeat(F.flatten(F.transform(one, lambda p: p["ids"])), copies)).alias("ids"))


def encode(docs: DataFrame, vocabulary: dict, giant: int = GIANT, chunk: int = CHUNK) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of every text.

    One space is put before a text, and characters without a piece become the tokens of their UTF-8 bytes, so ``decode`` gives back every text exactly.
    NULL texts count as empty.  Repeated rows each get their row; an empty table gives an empty result.  Texts of over
    ``giant`` characters are solved in chunks of ``chunk``.
    """
    words = vocabulary

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache: dict[str, bytes] = {}
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                yield pa.RecordBatch.from_arrays([part.column(0), _encode(words, cache, part.column(1).to_pylist())], ["doc_id", "ids"])

    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), F.concat(F.lit(" "), text_of()).alias("text"))
    short = rows.where(F.length("text") <= giant).select("doc_id", "text").mapInArrow(run, "doc_id long, ids array<int>")
    return short.unionByName(_encode_giants(rows.where(F.length("text") > giant), words, chunk))


def decode(tokens: DataFrame, vocabulary: dict) -> DataFrame:
    """``tokens`` (``doc_id``, ``ids``) with the ``text`` they stand for."""
    spelled = {i: p.encode() for p, (_, i) in vocabulary["pieces"].items()} | {i: bytes([b]) for b, i in vocabulary["bytes"].items()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [b"".join(map(spelled.__getitem__, ids.as_py())).decode()[1:] for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")
