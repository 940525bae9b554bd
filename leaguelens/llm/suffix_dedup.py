"""Removes passages that occur more than once in a corpus, byte for byte, with suffix arrays.

A passage counts from ``WIDTH`` bytes on.  All windows of that width are dealt to shards by their smallest
hash of ``GRAM`` neighbouring bytes: equal windows have the same one, so they meet, and windows that follow each other
mostly share it and travel together as one segment.  Segments whose hash occurs once in the corpus never leave
their document, unless they repeat a window themselves, as periodic text does.  Of equal segments a task sends one, and their bytes are
shuffled once.  The different segments of a shard get a suffix array by induced sorting.  Its permuted common prefixes tell which windows start anywhere else.
"""

from __future__ import annotations

import hashlib
from collections import Counter
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.common import row_key, text_of, written
from leaguelens.llm.suffix_array import repeated_windows

WIDTH = 200
GRAM = 32
# The filter of repeated hashes has so many bits, whatever the corpus; a full one costs time, not results.
FILTER_BITS = 27
SLICE_BITS = 21
# Bytes of segments in one suffix array, and the number of different segments of one hash that still fit one.
ARRAY_BYTES = 1 << 20
FULL_SHARD = 10_000
_BLOCK = 1 << 20
# Digests by which a task knows the segments that it has sent before.
_SENT = 500_000
_ROWS = 10_000
_MIX = np.uint64(0x9E3779B97F4A7C15)
_ODD = [np.uint64(x) for x in (0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3, 0x589965CC75374CC3)]


def segments(body: bytes, width: int, gram: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(hash, first window, end of windows) of the segments of a text, block by block.  ``gram`` is a power of two."""
    span = width - gram + 1  # grams in a window
    for start in range(0, len(body) - width + 1, _BLOCK):
        data = np.frombuffer(body, np.uint8, min(_BLOCK + width - 1, len(body) - start), start)
        value, size = (data.astype(np.uint64) + np.uint64(1)) * _MIX, 1
        while size < gram:
            value = value[:-size] * _ODD[size.bit_length() % len(_ODD)] + value[size:]
            value ^= value >> np.uint64(31)
            size *= 2
        least, size = value * _MIX, 1
        while size * 2 <= span:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        if size < span:
            least = np.minimum(least[: size - span], least[span - size :])
        first = np.flatnonzero(np.concatenate(([True], least[1:] != least[:-1])))
        end = np.append(first[1:], len(least))
        while (end - first > span).any():  # a periodic text repeats its hash
            cut = end - first > span
            first, end = np.concatenate((first, first[cut] + span)), np.concatenate((np.where(cut, first + span, end), end[cut]))
        yield least[first], first + start, end + start


def repeats_itself(body: bytes, first: int, end: int, width: int) -> bool:
    """Whether windows of one segment may be equal: the bytes that all of them share then occur once more in it."""
    return body.find(body[end - 1 : first + width], end, end + width - 1) >= 0


def _slot(hashes: np.ndarray) -> np.ndarray:
    return ((hashes * _MIX) >> np.uint64(64 - FILTER_BITS)).astype(np.int32)


def _repeated_hashes(rows: DataFrame, width: int, gram: int) -> np.ndarray:
    """A bit for every filter slot that two or more segments of the corpus hit, or one that may repeat a window itself."""

    def slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch.column(0):
                body = text.as_py().encode()
                for hashes, first, end in segments(body, width, gram):
                    twice = [repeats_itself(body, a, b, width) for a, b in zip(first.tolist(), end.tolist())]
                    yield pa.RecordBatch.from_arrays([pa.array(_slot(np.concatenate((hashes, hashes[twice]))))], ["slot"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: dict[int, np.ndarray] = {}
        for batch in batches:
            slot = batch.column(0).to_numpy()
            for part in np.unique(slot >> SLICE_BITS).tolist():
                bits = parts.setdefault(part, np.zeros(1 << SLICE_BITS, bool))
                bits[slot[slot >> SLICE_BITS == part] & ((1 << SLICE_BITS) - 1)] = True
        yield pa.RecordBatch.from_arrays([pa.array(list(parts), pa.int32()), pa.array([np.packbits(b).tobytes() for b in parts.values()], pa.binary())], ["part", "bits"])

    hit = rows.select("text").mapInArrow(slots, "slot int").groupBy("slot").count().where("count > 1")
    parts = hit.select("slot").repartition(F.shiftright("slot", SLICE_BITS)).mapInArrow(fill, "part int, bits binary").collect()
    out = np.zeros((1 << (FILTER_BITS - SLICE_BITS), 1 << (SLICE_BITS - 3)), np.uint8)
    for part, bits in parts:
        out[part] = np.frombuffer(bits, np.uint8)
    return out.reshape(-1)


def _runs(flags: np.ndarray) -> list[int]:
    """Start and end of each run of true flags, in one list."""
    return np.flatnonzero(np.diff(np.concatenate(([0], flags.astype(np.int8), [0])))).tolist()


def _repeats(found: DataFrame, width: int, full_shard: int) -> DataFrame:
    """``digest`` of each different segment with repeated windows and their ``runs``; of an overfull shard NULL runs and the ``segment``."""

    def different(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, bytes, bytes, int]]:
        """(hash, digest, segment, rows) of each segment; its rows follow each other, one with the bytes first."""
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        for (h, digest), same in groupby(rows, key=lambda r: r[:2]):
            segment = next(same)[2]
            yield h, digest, segment, 1 + sum(1 for _ in same)

    def rows(digests: list, runs: list, own: list | None = None) -> pa.RecordBatch:
        kinds = [pa.binary(), pa.list_(pa.int32()), pa.binary()]
        return pa.RecordBatch.from_arrays([pa.array(x, k) for x, k in zip((digests, runs, own or [None] * len(digests)), kinds)], ["digest", "runs", "segment"])

    def solved(group: list[tuple]) -> pa.RecordBatch:
        flags = repeated_windows([s for _, s, _ in group], width) if group else []
        runs = [[0, len(s) - width + 1] if n > 1 else _runs(f) for (_, s, n), f in zip(group, flags)]
        return rows([d for (d, _, _), r in zip(group, runs) if r], [r for r in runs if r])

    def single(shard: list[tuple]) -> bool:
        """Whether the shard needs no suffix array: all windows of its only segment are repeated, or none."""
        return len(shard) == 1 and (shard[0][2] > 1 or not repeats_itself(shard[0][1], 0, len(shard[0][1]) - width + 1, width))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, alone, size = [], [], 0
        for _, entries in groupby(different(batches), key=lambda r: r[0]):
            shard, full = [], False
            for _, digest, segment, n in entries:
                shard.append((digest, segment, n))
                if full or len(shard) > full_shard:
                    yield rows([x[0] for x in shard], [None] * len(shard), [x[1] for x in shard])
                    shard, full = [], True
            if single(shard):
                alone += [(d, [0, len(s) - width + 1]) for d, s, n in shard if n > 1]
            else:
                ready += shard
                size += sum(len(x[1]) for x in shard)
            if size >= ARRAY_BYTES or len(alone) >= _ROWS:
                yield solved(ready)
                yield rows([d for d, _ in alone], [r for _, r in alone])
                ready, alone, size = [], [], 0
        yield solved(ready)
        yield rows([d for d, _ in alone], [r for _, r in alone])

    # a third copy within a task tells nothing new
    dealt = found.where("copy <= 2").select("hash", "digest", "segment").repartition("hash")
    return dealt.sortWithinPartitions("hash", "digest", F.col("segment").isNull()).mapInArrow(run, "digest binary, runs array<int>, segment binary")


def _count_windows(crowded: DataFrame, found: DataFrame, width: int) -> DataFrame:
    """``digest`` and ``runs`` for segments of overfull shards, by counting digests of single windows."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for d, s in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                windows = [xxhash.xxh128_digest(s[i : i + width]) for i in range(len(s) - width + 1)]
                at = pa.array(np.arange(len(windows), dtype=np.int32))
                yield pa.RecordBatch.from_arrays([pa.array([d] * len(windows)), at, pa.array(windows)], ["digest", "at", "window"])

    copies = found.join(crowded.select("digest"), "digest", "left_semi").groupBy("digest").count()
    windows = crowded.select("digest", "segment").mapInArrow(run, "digest binary, at int, window binary").join(copies, "digest")
    often = windows.groupBy("window").agg(F.sum("count").alias("n")).where("n > 1").select("window")
    marked = windows.join(often, "window").groupBy("digest").agg(F.collect_list("at").alias("at"))
    return marked.select("digest", F.flatten(F.transform("at", lambda i: F.array(i, i + 1))).alias("runs"))


def remove_repeats(docs: DataFrame, width: int = WIDTH, gram: int = GRAM, full_shard: int = FULL_SHARD) -> DataFrame:
    """Per document, what is left of its UTF-8 bytes without those that any repeated string of ``width`` bytes covers.

    A string is repeated if it also starts anywhere else, in the same or another document, overlaps included; strings are judged on the
    input.  NULL texts count as empty.  Repeated rows each get their row, and repeat each other.  An empty table
    gives an empty result.

    Columns: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs), ``kept_sha256`` and ``spans`` (start and end of each
    removed run, in one list).
    """
    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), text_of().alias("text"))
    repeated = docs.sparkSession.sparkContext.broadcast(_repeated_hashes(rows, width, gram))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sent: Counter[bytes] = Counter()
        for batch in batches:
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                body = text.as_py().encode()
                for hashes, first, end in segments(body, width, gram):
                    slot = _slot(hashes)
                    hit = np.flatnonzero((repeated.value[slot >> 3] >> (7 - (slot & 7)).astype(np.uint8)) & 1)
                    own = [body[a : b + width - 1] for a, b in zip(first[hit].tolist(), end[hit].tolist())]
                    digests, copies = [hashlib.md5(s).digest() for s in own], []
                    if len(sent) > _SENT:
                        sent.clear()
                    for digest in digests:
                        sent[digest] += 1
                        copies.append(sent[digest])
                    columns = [
                        pa.array([key] * len(own), pa.binary()),
                        pa.array(first[hit].astype(np.int64)),
                        pa.array(hashes[hit].view(np.int64)),
                        pa.array(digests, pa.binary()),
                        pa.array(copies, pa.int32()),
                        pa.array([s if n == 1 else None for s, n in zip(own, copies)], pa.binary()),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["key", "start", "hash", "digest", "copy", "segment"])

    found = written(rows.select("key", "text").mapInArrow(cut, "key binary, start long, hash long, digest binary, copy int, segment binary"), "segments")
    solved = written(_repeats(found, width, full_shard), "repeated-windows")
    runs = solved.where("runs IS NOT NULL").select("digest", "runs").unionByName(_count_windows(solved.where("runs IS NULL"), found, width))
    spans = found.select("key", "start", "digest").join(runs, "digest").groupBy("key").agg(F.collect_list(F.struct("start", "runs")).alias("found"))

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, parts in zip(batch.column(1), batch.column(2).to_pylist()):
                body, spans = text.as_py().encode(), []
                for a, b in sorted((p["start"] + a, p["start"] + b + width - 1) for p in parts or [] for a, b in zip(p["runs"][::2], p["runs"][1::2])):
                    if spans and a <= spans[-1]:
                        spans[-1] = max(spans[-1], b)
                    else:
                        spans += [a, b]
                digest, edges = hashlib.sha256(), [0, *spans, len(body)]
                for a, b in zip(edges[::2], edges[1::2]):
                    digest.update(body[a:b])
                out.append((len(body), sum(spans[1::2]) - sum(spans[::2]), len(spans) // 2, digest.hexdigest(), spans))
            columns = zip(*out) if out else [[]] * 5
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds))], names)

    names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "spans"]
    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, spans array<long>"
    return rows.join(spans, "key", "left").select("doc_id", "text", "found").mapInArrow(kept, schema)
