"""Even shards for training: a minimax partition of ordered groups of equal texts.

Groups of equal texts never part.  They are ordered by a hash of the text, and
neighbouring groups form ``BLOCKS`` atomic blocks, so their sizes are a list of bounded
length however large the corpus is.  The smallest shard capacity for which a greedy
pass needs no more than the given number of shards is found by binary search, and the
greedy pass at that capacity makes the cuts.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.llm.common import text_of, written

BLOCKS = 1 << 16
ROW_OVERHEAD = 8


def _greedy(ends: np.ndarray, capacity: int, shards: int) -> list[int] | None:
    """Cut positions of the greedy pass, or None if it needs more than ``shards``.  ``ends``: running sums."""
    cuts, done = [0], 0
    while cuts[-1] < len(ends):
        if len(cuts) > shards:
            return None
        # leave at least one block for each shard still to come
        last = max(cuts[-1] + 1, len(ends) - (shards - len(cuts)))
        cuts.append(min(int(np.searchsorted(ends, done + capacity, side="right")), last))
        done = int(ends[cuts[-1] - 1])
    return cuts


def minimax_cuts(sizes: np.ndarray, shards: int) -> list[int]:
    """Cut positions that divide ``sizes``, in their order, into at most ``shards`` runs with the smallest largest sum."""
    if not len(sizes):
        return [0]
    ends = np.cumsum(sizes, dtype=np.int64)
    low, high = max(int(sizes.max()), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if _greedy(ends, middle, shards) else (middle + 1, high)
    return _greedy(ends, low, shards)


def place_blocks(sizes: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each block.

    A block above the average of what is left (a text with very many copies) fills a shard of
    its own; the others are cut by ``minimax_cuts``, so one large group doesn't
    leave later shards empty.
    """
    out, order, own, rest = np.zeros(len(sizes), dtype=np.int32), np.argsort(-sizes, kind="stable"), 0, int(sizes.sum())
    while own < min(shards - 1, len(order)) and sizes[order[own]] * (shards - own) > rest:
        out[order[own]] = own
        rest -= int(sizes[order[own]])
        own += 1
    left = np.sort(order[own:])
    cuts = minimax_cuts(sizes[left], shards - own)
    for i in range(len(cuts) - 1):
        out[left[cuts[i] : cuts[i + 1]]] = own + i
    return out


def assign_shards(docs: DataFrame, shards: int = 24) -> DataFrame:
    """Put every row of ``docs`` into one of ``shards`` shards of nearly equal bytes.

    A row's size is its text's length in UTF-8 plus 8; a NULL text counts as empty.  Rows with equal texts
    share a shard; repeated rows each get a slot.  Fewer distinct texts than shards leave shards
    empty, an empty table gives an empty result.

    Columns: ``doc_id``, ``size``, ``text_crc32``, ``law`` (``bytes``: sizes are what is evened out), ``shard``,
    ``slot`` (0, 1, ... within the shard) and ``grown_shard`` (NULL: these shards aren't made to grow).
    """
    rows = written(
        docs.select(
            "doc_id",
            (F.octet_length(text_of()) + ROW_OVERHEAD).cast("long").alias("size"),
            F.crc32(text_of().cast("binary")).alias("text_crc32"),
            F.pmod(F.xxhash64(text_of()), F.lit(BLOCKS)).cast("int").alias("block"),
            F.spark_partition_id().alias("part"),
        ),
        "shard-rows",
    )
    blocks = rows.groupBy("block").agg(F.sum("size").alias("size")).toPandas().sort_values("block")
    plan = pd.DataFrame({"block": blocks["block"].to_numpy(), "shard": place_blocks(blocks["size"].to_numpy(dtype=np.int64), shards)})
    placed = rows.join(F.broadcast(docs.sparkSession.createDataFrame(plan, "block int, shard int")), "block")
    # Rows are numbered within each written part of a shard; a part's numbers start where the parts before it end.
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        placed.groupBy("part", "shard")
        .agg(F.count(F.lit(1)).alias("n"))
        .select("part", "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    numbered = placed.withColumn("nth", F.row_number().over(Window.partitionBy("part", "shard").orderBy("doc_id", "text_crc32")))
    return numbered.join(starts, ["part", "shard"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        (F.col("start") + F.col("nth") - 1).cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
