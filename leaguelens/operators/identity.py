"""Stable integer ids without a global sort.

Rows are numbered within ordered key buckets (one shuffle on the bucket
key, spread over all tasks), and each bucket is shifted by the number of
rows in the buckets before it.  The per-bucket counts are summed within ranges of
buckets, and only one total per range is ordered together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.session import checkpoint_dir


def assign_identity(df: DataFrame, id_col: str, buckets: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Fill ``id_col`` with 1, 2, 3... after the current maximum, in (buckets, order) order.

    Rows that already carry an id keep it; rows without one get the next
    ids in order, so rerunning on the same rows gives the same ids.
    """
    if id_col in df.columns:
        supplied = df.where(F.col(id_col).isNotNull())
        todo = df.where(F.col(id_col).isNull()).drop(id_col)
        start = supplied.agg(F.max(id_col)).first()[0] or 0
    else:
        supplied = None
        todo = df
        start = 0
    row_w = Window.partitionBy(*buckets).orderBy(*order)
    numbered = todo.withColumn("_rn", F.row_number().over(row_w))
    counts = todo.groupBy(*buckets).agg(F.count(F.lit(1)).alias("_n"))
    # Written down, since the ranges are sampled and must not shift between their two uses.
    checkpoint_dir(df.sparkSession)
    ranged = counts.repartitionByRange(*buckets).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = lambda w: F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = ranged.groupBy("_range").agg(F.sum("_n").alias("_n")).select("_range", before(Window.orderBy("_range")).alias("_start"))
    within = ranged.withColumn("_within", before(Window.partitionBy("_range").orderBy(*buckets)))
    offsets = within.join(F.broadcast(starts), "_range").select(*buckets, (F.col("_start") + F.col("_within")).alias("_off"))
    cond = [numbered[b].eqNullSafe(offsets[b]) for b in buckets]
    out = numbered.join(offsets, cond, "inner").select(
        *[numbered[c] for c in todo.columns],
        (F.lit(start) + offsets["_off"] + numbered["_rn"]).cast("bigint").alias(id_col),
    )
    if supplied is not None:
        out = supplied.select(*out.columns).unionByName(out)
    return out
