"""Connected components of a large graph, by alternating large and small stars.

Each round links every node's larger neighbours, then its smaller ones, to the smallest
node it sees, until nothing changes.  Neighbours are only reduced to their minimum and
joined back, never gathered, so a node with very many links costs no task more than its rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.common import written


def _star(links: DataFrame, large: bool) -> DataFrame:
    """One round over links (a, b) with a > b; returns links of the same form."""
    if large:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        moved = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    else:
        least = links.groupBy("a").agg(F.min("b").alias("m"))
        linked = links.join(least, "a")
        moved = linked.select(F.col("b").alias("a"), F.col("m").alias("b")).unionByName(least.select("a", F.col("m").alias("b")))
    return moved.where("a != b").distinct()


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every linked node.

    ``links`` has two columns of one orderable type, without NULL; direction, repeats and
    links of a node to itself don't matter.  Returns ``node`` and ``root``, the smallest node of the
    component, for all nodes but the roots themselves.
    """
    a, b = links.columns
    now = written(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a != b").distinct(), "links")
    state, before = _state(now), None
    while state[0] and state != before:
        now = written(_star(_star(now, large=True), large=False), "links")
        state, before = _state(now), state
    return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
