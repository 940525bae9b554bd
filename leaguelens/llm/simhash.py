"""Near-duplicate detection with 64-bit SimHash fingerprints.

Two fingerprints are linked if they differ in at most ``DISTANCE`` bits.  Links are found through an
embedding: a fingerprint's 32 segments of two bits become their bit counts, and the Manhattan distance
of two such vectors never exceeds the number of differing bits.  The counts form eight coordinates
of four segments each.  A distance of four leaves at least four of the eight unchanged, so each
fingerprint is filed in the grid cells given by every choice of four coordinates, and linked fingerprints share
a cell.  Within a cell the Manhattan distance rules pairs out and the fingerprints themselves decide.

A cell's fingerprints are compared but its pairs are never put out: a cell gives only the links that
join its fingerprints into groups.  Cells too full for that are solved without pairs: two
fingerprints at most four bits apart have a common neighbour at most two bits from either, and all
neighbours of that one are linked to each other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.common import keep_rows, row_key, text_of, written
from leaguelens.llm.components import connected_components

SHINGLE = 4
DISTANCE = 4
SEED = 42
# Distinct fingerprints of a cell that are still compared with each other.
FULL_CELL = 8192
# Longest run of shingles whose bits are counted at once.
_BLOCK = 65_536

_LOW = 0x5555555555555555
_UPPER = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))


def fingerprint(text: str, shingle: int = SHINGLE) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number; 0 without words."""
    words = text.encode().translate(_UPPER).split()
    if not words:
        return 0
    body, size, n = b" ".join(words), min(shingle, len(words)), max(1, len(words) - shingle + 1)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))[:n]
    stops = ends[size - 1 : size - 1 + n] - 1
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, n, _BLOCK):
        spans = zip(starts[at : at + _BLOCK].tolist(), stops[at : at + _BLOCK].tolist())
        hashes = np.array([digest(body[a:b], SEED) for a, b in spans], dtype=np.uint64)
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > n, bitorder="little")
    return int(bits.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int = SHINGLE) -> DataFrame:
    """``doc_id``, the row's ``key`` and ``fp`` for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fps = pa.array([fingerprint(t.as_py(), shingle) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), fps], ["doc_id", "key", "fp"])

    rows = docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), text_of().alias("text"))
    return rows.mapInArrow(run, "doc_id long, key binary, fp long")


def embed(fp: np.ndarray) -> np.ndarray:
    """Segment bit counts in unary code (0: 00, 1: 01, 2: 11), so that differing bits are the Manhattan distance."""
    high = fp >> np.uint64(1)
    return ((fp | high) & np.uint64(_LOW)) | (((fp & high) & np.uint64(_LOW)) << np.uint64(1))


def _group(cell: np.ndarray, fp: np.ndarray, distance: int) -> np.ndarray:
    """For rows sorted by cell, the first row of the group that links within the cell put each row in."""
    counts, parent = embed(fp), np.arange(len(fp))

    def find(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    here, step = np.arange(len(fp)), 0
    while len(here):
        step += 1
        here = here[here + step < len(fp)]
        here = here[cell[here] == cell[here + step]]
        near = here[np.bitwise_count(counts[here] ^ counts[here + step]) <= distance]
        near = near[np.bitwise_count(fp[near] ^ fp[near + step]) <= distance]
        near = near[parent[near] != parent[near + step]]
        for i in near.tolist():
            a, b = find(i), find(i + step)
            parent[max(a, b)] = min(a, b)
        if len(near):
            while (parent[parent] != parent).any():
                parent = parent[parent]
    return parent


def _cells(fps: DataFrame, distance: int) -> DataFrame:
    """Every fingerprint once for each choice of coordinates: ``cell`` and ``fp``."""
    picks = list(combinations(range(8), 8 - distance))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fp = batch.column(0).to_numpy()
            parts = embed(fp.view(np.uint64)).view(np.uint8).reshape(-1, 8)
            for n, pick in enumerate(picks):
                cell = np.full(len(fp), n, dtype=np.int64)
                for i in pick:
                    cell = (cell << 8) | parts[:, i]
                yield pa.RecordBatch.from_arrays([pa.array(cell), batch.column(0)], ["cell", "fp"])

    return fps.mapInArrow(run, "cell long, fp long")


def near_links(fps: DataFrame, distance: int = DISTANCE, full_cell: int = FULL_CELL) -> DataFrame:
    """Links (a, b) within grid cells; their components are those of all pairs of ``fp`` that share such a cell.

    A cell of more than about ``full_cell`` fingerprints isn't compared; each of its members comes as a row (a, NULL).
    """

    def batch_of(a: np.ndarray, b: np.ndarray | None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)], ["a", "b"])

    def solved(cell: np.ndarray, fp: np.ndarray) -> pa.RecordBatch:
        root = _group(cell, fp.view(np.uint64), distance)
        own = np.flatnonzero(root != np.arange(len(root)))
        return batch_of(fp[own], fp[root[own]])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, fp, full = np.empty(0, np.int64), np.empty(0, np.int64), None
        for batch in batches:
            new_cell, new_fp = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            if full is not None:
                more = int(np.searchsorted(new_cell, full, side="right"))
                yield batch_of(new_fp[:more], None)
                new_cell, new_fp = new_cell[more:], new_fp[more:]
            cell, fp = np.append(cell, new_cell), np.append(fp, new_fp)
            if not len(cell):
                continue
            full, last = None, int(np.searchsorted(cell, cell[-1]))
            yield solved(cell[:last], fp[:last])
            cell, fp = cell[last:], fp[last:]
            if len(cell) > full_cell:
                yield batch_of(fp, None)
                full, cell, fp = cell[-1], cell[:0], fp[:0]
        yield solved(cell, fp)

    return _cells(fps, distance).repartition("cell").sortWithinPartitions("cell").mapInArrow(run, "a long, b long")


def common_neighbours(fps: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) whose components are those of all pairs of ``fp`` at most ``distance`` bits apart, without comparing pairs.

    Every fingerprint meets the others at the values half the distance away from both.
    At most 2,081 distinct fingerprints can meet at one value.
    """
    masks = np.array([sum(1 << b for b in bits) for n in range(distance // 2 + 1) for bits in combinations(range(64), n)], dtype=np.uint64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fp in batch.column(0).to_numpy():
                at = pa.array((masks ^ fp.view(np.uint64)).view(np.int64))
                yield pa.RecordBatch.from_arrays([at, pa.array(np.full(len(masks), fp))], ["at", "a"])

    met = fps.mapInArrow(run, "at long, a long")
    return met.select("a", F.min("a").over(Window.partitionBy("at")).alias("b")).where("a != b").distinct()


def _groups(docs: DataFrame, shingle: int, distance: int, full_cell: int) -> tuple[DataFrame, DataFrame]:
    """Every row with its fingerprint, and every distinct fingerprint with the first row of its component."""
    if distance not in (2, 4):
        raise ValueError("distance must be 2 or 4")
    rows = written(fingerprints(docs, shingle), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    classes = rows.groupBy("fp").agg(F.min(order).alias("first"))
    found = written(near_links(classes.select("fp"), distance, full_cell).distinct(), "near-links")
    crowded = common_neighbours(found.where("b IS NULL").select(F.col("a").alias("fp")).distinct(), distance)
    links = found.where("b IS NOT NULL").unionByName(crowded)
    roots = connected_components(links)
    rooted = classes.join(roots, classes["fp"] == roots["node"], "left").select("fp", "first", F.coalesce("root", "fp").alias("root"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component"))
    return rows, rooted.select("fp", "root").join(firsts, "root").select("fp", "component")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE, full_cell: int = FULL_CELL) -> DataFrame:
    """Per document, its SimHash fingerprint and its group of near duplicates.

    Texts are lower-cased (A to Z), words are runs of anything but ASCII white space, and shingles are
    ``shingle`` words joined by spaces, repeats included (the whole text if it has fewer).  NULL, empty and blank texts have the
    fingerprint zero and are linked like any other.  Repeated rows each get their row; an empty table gives an empty result.

    Columns: ``doc_id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id``, the smallest ``doc_id`` that links of
    at most ``distance`` differing bits reach (NULL if the component has no other id).
    """
    rows, members = _groups(docs, shingle, distance, full_cell)
    return rows.join(members, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("component.doc_id").alias("component_id")
    )


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE, distance: int = DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest ``doc_id``; columns unchanged."""
    _, members = _groups(docs, shingle, distance, FULL_CELL)
    return keep_rows(docs, members.select(F.col("component.key").alias("key")).distinct())
