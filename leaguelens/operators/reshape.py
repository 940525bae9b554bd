"""Reshaping operators: side mirroring, slot unpivoting, best-of-union and capped top-k.

All are single-pass column expressions or one window each, so none adds
a shuffle beyond the one its grouping key needs.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def mirror_sides(
    df: DataFrame,
    keep: Sequence[str | Column],
    sides: Mapping[str, tuple[Column, Column]],
    second_when: Column | None = None,
) -> DataFrame:
    """Emit every row once from each side of a two-party record.

    ``sides`` maps an output name to its (first side, second side)
    expressions.  The two views come from one scan through ``inline`` of a
    two-element array; ``second_when`` limits the mirrored view to rows
    where it holds (the array then has one element).
    """
    first = F.struct(*[a.alias(name) for name, (a, _) in sides.items()])
    second = F.struct(*[b.alias(name) for name, (_, b) in sides.items()])
    both = F.array(first, second)
    if second_when is not None:
        both = F.when(second_when, both).otherwise(F.array(first))
    return df.select(*keep, F.inline(both))


def unpivot_slots(
    df: DataFrame, keep: Sequence[str | Column], families: Mapping[str, str], n: int, slot: str = "slot"
) -> DataFrame:
    """One row per numbered slot of parallel column families.

    ``families`` maps an output name to a column name pattern with ``{i}``
    for the slot number (1..n), e.g. ``{"player_key": "player_key_{i}"}``.
    """
    slots = F.array(
        *[F.struct(*[F.col(p.format(i=i)).alias(name) for name, p in families.items()]) for i in range(1, n + 1)]
    )
    base = df.select(*keep, slots.alias("_slots"))
    names = [c for c in base.columns if c != "_slots"]
    return base.select(*names, F.posexplode("_slots").alias("_pos", "_slot")).select(
        *names, (F.col("_pos") + 1).alias(slot), "_slot.*"
    )


def union_best(frames: Sequence[DataFrame], keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """Union frames by name and keep the first row per key in ``order``."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    w = Window.partitionBy(*keys).orderBy(*order)
    return out.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def top_k_by_category(
    df: DataFrame, by: Sequence[str], category: str, order: Sequence[Column], caps: Mapping[str, int]
) -> DataFrame:
    """Keep the first k rows per (``by``, category) in ``order``, k set per category.

    Categories without a cap are dropped.  The largest cap is also applied
    as a literal bound, which lets Spark limit every window group on both
    sides of the exchange.
    """
    cap = None
    for value, k in caps.items():
        cap = F.when(F.col(category) == value, k) if cap is None else cap.when(F.col(category) == value, k)
    w = Window.partitionBy(*by, category).orderBy(*order)
    ranked = df.withColumn("_rn", F.row_number().over(w))
    return ranked.where((F.col("_rn") <= max(caps.values())) & (F.col("_rn") <= cap)).drop("_rn")


def sort_rows(df: DataFrame, order: Sequence[tuple[str, str]]) -> DataFrame:
    """Sort by several columns with mixed directions, NULL counting as the largest value.

    ``order`` lists ``(column, "asc" | "desc")``: ascending puts NULL last,
    descending puts it first.  This is a global sort (a range-partitioned
    shuffle), meant for written outputs, never inside a view.
    """
    cols = []
    for name, direction in order:
        if direction not in ("asc", "desc"):
            raise ValueError(f"unknown sort direction {direction!r}")
        cols.append(F.col(name).asc_nulls_last() if direction == "asc" else F.col(name).desc_nulls_first())
    return df.orderBy(*cols)
