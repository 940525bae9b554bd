"""Best-fit packing of documents into training sequences of several permitted lengths.

Lengths are UTF-8 bytes, the tokens of a byte-level model, and each piece is followed by
one end mark.  A document longer than the longest sequence is cut into pieces, so every
byte lands in exactly one sequence.

Within a task, pieces are packed by decreasing length.  A piece goes to the open
sequence it fills best.  If none has room, a new one is opened in the length that
costs least per byte it can still be filled with, given the pieces that are left.
In the end every sequence shrinks to the shortest permitted length that holds it.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.common import text_of

LENGTHS = (1024, 2048, 4096, 8192, 16384)
# What a sequence costs beside its length: a fixed share in bytes, and attention's growth with the length.
FIXED_COST = 64
ATTENTION = 1 / 65_536
# Bytes of text that are packed together; each document adds ``ROW_BYTES``, so that empty ones fill a batch too.
BATCH_BYTES = 32 << 20
ROW_BYTES = 64

_SCHEMA = (
    "sequence_id string, capacity int, used int, doc_ids array<long>, starts array<long>, lengths array<int>, texts array<string>"
)


def cost(capacity: int) -> float:
    return FIXED_COST + capacity * (1 + capacity * ATTENTION)


def cut_text(body: bytes, most: int) -> list[tuple[int, int]]:
    """(start, end) of pieces of at most ``most`` bytes, never within a character; an empty text is one empty piece."""
    out, at = [], 0
    while len(body) - at > most:
        end = at + most
        while body[end] & 0xC0 == 0x80:
            end -= 1
        out.append((at, end))
        at = end
    return [*out, (at, len(body))]


def pack(sizes: np.ndarray, lengths: tuple[int, ...] = LENGTHS) -> list[tuple[int, int, list[int]]]:
    """(capacity, used, indexes of pieces) of each sequence.  No size may exceed the longest length."""
    order = np.argsort(-sizes, kind="stable")
    left = np.append(np.cumsum(sizes[order][::-1])[::-1], 0)  # total size from each rank on
    falling = -sizes[order]
    rooms: list[tuple[int, int]] = []  # (free bytes, sequence), ascending
    bins: list[list] = []
    for rank, i in enumerate(order.tolist()):
        size = int(sizes[i])
        at = bisect_left(rooms, (size, -1))
        if at < len(rooms):
            room, b = rooms.pop(at)
        else:

            def price(capacity: int) -> float:
                # what is still to come and would fit beside this piece
                first = max(rank + 1, int(np.searchsorted(falling, size - capacity)))
                return cost(capacity) / min(capacity, size + int(left[first]))

            room = min((c for c in lengths if c >= size), key=price)
            b = len(bins)
            bins.append([room, []])
        bins[b][1].append(i)
        if room > size:
            insort(rooms, (room - size, b))
    out = []
    for _, items in bins:
        used = int(sizes[items].sum())
        out.append((min(c for c in lengths if c >= used), used, items))
    return out


def pack_documents(docs: DataFrame, lengths: tuple[int, ...] = LENGTHS, with_text: bool = False) -> DataFrame:
    """Pack whole documents into sequences; one row per sequence.

    NULL and empty texts take a piece of no bytes and their end mark.  Repeated rows are packed as often as they
    occur.  An empty table gives no sequences.  Documents are packed with those of their input partition,
    in batches of bounded size, so nothing is shuffled.

    Columns: ``sequence_id``, ``capacity`` (its permitted length), ``used`` (bytes and end marks), and for its pieces in order
    ``doc_ids``, ``starts`` (byte offsets in the document) and ``lengths``; ``texts`` if ``with_text``, else NULL.
    """
    lengths = tuple(sorted(lengths))

    def packed(held: list[tuple], prefix: str) -> pa.RecordBatch:
        pieces = [(d, a, b, t[a:b] if with_text else None) for d, t in held for a, b in cut_text(t, lengths[-1] - 1)]
        rows = pack(np.array([b - a + 1 for _, a, b, _ in pieces], dtype=np.int64), lengths)
        columns: list[list] = [[] for _ in range(7)]
        for n, (capacity, used, items) in enumerate(rows):
            own = [pieces[i] for i in items]
            texts = [x.decode() for *_, x in own] if with_text else None
            row = (f"{prefix}-{n}", capacity, used, [p[0] for p in own], [p[1] for p in own], [p[2] - p[1] for p in own], texts)
            for column, value in zip(columns, row):
                column.append(value)
        kinds = [pa.string(), pa.int32(), pa.int32(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.list_(pa.string())]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, nth, held, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for d, t in zip(batch.column(0).to_pylist(), batch.column(1)):
                held.append((d, t.as_py().encode()))
                size += len(held[-1][1]) + ROW_BYTES
                if size >= BATCH_BYTES:
                    yield packed(held, f"{part}-{nth}")
                    nth, held, size = nth + 1, [], 0
        if held:
            yield packed(held, f"{part}-{nth}")

    names = [x.split()[0] for x in _SCHEMA.split(", ")]
    return docs.select(F.col("doc_id").cast("long"), text_of().alias("text")).mapInArrow(run, _SCHEMA)
