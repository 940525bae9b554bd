"""Join helpers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_broadcast(dim: DataFrame, max_rows: int = 200_000) -> DataFrame:
    """Mark an already reduced dimension for broadcast when it is provably small.

    The row count is checked first (a cheap job over a small table).  Above
    the bound the frame is returned unmarked and the join falls back to a
    shuffle join, where adaptive execution splits skewed partitions.
    """
    n = dim.limit(max_rows + 1).count()
    return F.broadcast(dim) if n <= max_rows else dim


def backfill(df: DataFrame, key: Column, col: str, donors: DataFrame | None = None, order: str = "inserted_timestamp") -> DataFrame:
    """Fill a blank or NULL ``col`` from another row with the same ``key``.

    The filler is the donor rows' newest non-blank value of ``col`` (ties on
    ``order`` to the greater text); ``donors`` defaults to ``df`` itself.  Donors are
    reduced to one value per key by a grouped aggregate, which combines a
    key's rows inside each map task before the shuffle, so a key held by a
    large share of the rows costs one row per task.  The one-row-per-key
    filler is broadcast behind a row-count check, else shuffle-joined.
    Rows of ``df`` are never repeated or dropped.
    """
    src = donors if donors is not None else df
    filler = (
        src.where(F.col(col) != "")
        .groupBy(key.alias("_fill_key"))
        .agg(F.max_by(F.col(col), F.struct(F.col(order), F.col(col))).alias("_fill"))
    )
    filler = bounded_broadcast(filler)
    joined = df.join(filler, key == filler["_fill_key"], "left")
    filled = F.when(F.col(col) != "", F.col(col)).otherwise(F.coalesce(F.col("_fill"), F.col(col)))
    return joined.select(*[filled.alias(c) if c == col else F.col(c) for c in df.columns])
