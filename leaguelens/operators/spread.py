"""Dealing large tables out to tasks of bounded size.

Snapshot tables compress so well that one part of a file can hold tens of millions of rows.  Sorting or grouping them where they
are read, or in a number of partitions that doesn't grow with them, takes more memory of a task the larger the table is.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_TASK = 1_000_000
# Tasks that share the rows of a key which comes very often, and the groups of keys in which such a key is looked for.
_SHARES = 16
_BUCKETS = 4096
# Up to so many partitions a task sends its rows on as it reads them; for more, Spark first sorts them in memory.
_UNSORTED = 200
# Grouping takes less memory for a row than windows do: its tasks take so many times the rows before a table is sent twice.
_CROWDED = 5


def _partitions(df: DataFrame, rows: int, rows_per_task: int) -> int:
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), math.ceil(rows / rows_per_task))


def _deal(df: DataFrame, n: int, keys: Sequence[str]) -> DataFrame:
    """Rows of equal ``keys`` together in ``n`` partitions; if they are very many, by way of fewer, so that no task sorts a large part of a file."""
    if n > _UNSORTED:
        # the filter keeps every row; without it Spark would merge the two steps
        df = df.repartition(_UNSORTED, *keys).where(F.spark_partition_id() >= 0)
    return df.repartition(n, *keys)


def spread(df: DataFrame, keys: Sequence[str], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Rows of equal ``keys`` together, in as many partitions as keep each near ``rows_per_task`` rows.

    Windows and groups on ``keys`` and further columns then need no other shuffle.  The rows are counted first.
    """
    return _deal(df, _partitions(df, df.count(), rows_per_task), keys)


def fold(df: DataFrame, keys: Sequence[str], name: str, first: Column, merge: Callable[[str], Column], rows_per_task: int = ROWS_PER_TASK) -> DataFrame:
    """One row per distinct ``keys`` with the aggregate ``first`` as ``name``; ``merge`` combines partial results.

    Meant for tables whose rows are mostly different.  A large one is dealt out before it is grouped.  If a key comes so often that its rows
    are too many for one task, several tasks share them and their results are merged.
    """
    counts = [r["count"] for r in df.groupBy(F.pmod(F.hash(*keys), F.lit(_BUCKETS)).alias("bucket")).count().collect()]
    rows = sum(counts)
    if rows <= rows_per_task:
        return df.groupBy(*keys).agg(first.alias(name))
    n = _partitions(df, rows, rows_per_task)
    if rows <= _CROWDED * _UNSORTED * rows_per_task:
        n = min(n, _UNSORTED)
    if max(counts) <= max(rows_per_task, 2 * rows / _BUCKETS):
        return _deal(df, n, keys).groupBy(*keys).agg(first.alias(name))
    shares = _deal(df.withColumn("_share", F.spark_partition_id() % _SHARES), n, [*keys, "_share"])
    parts = shares.groupBy(*keys, "_share").agg(first.alias(name))
    return _deal(parts, n, keys).groupBy(*keys).agg(merge(name).alias(name))
