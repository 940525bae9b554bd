"""Newest row per natural key.

Nearly every view starts by resolving each key to its latest snapshot.
``row_number() == 1`` over a window lets Spark insert a WindowGroupLimit on
both sides of the shuffle, so each map task already keeps only its newest
row per key before anything is exchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.tables import TS


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    ts: str = TS,
    tiebreak: Sequence[Column] | None = None,
) -> DataFrame:
    """Keep the row with the greatest ``ts`` per key.

    Ties on ``ts`` go to the row whose remaining columns are smallest as
    text, NULL first, unless ``tiebreak`` orders them otherwise.  A NULL key
    part is a key value of its own.  Exact duplicates give one row.
    """
    key_names = {k for k in keys if isinstance(k, str)}
    if tiebreak is None:
        tiebreak = [
            F.col(c).cast("string").asc_nulls_first()
            for c in df.columns
            if c != ts and c not in key_names
        ]
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc_nulls_last(), *tiebreak)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def latest_rows(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], ts: str = TS
) -> DataFrame:
    """Project ``columns`` first, then keep the latest row per key.

    Pruning before the window keeps the shuffle narrow: only the columns a
    view reads travel through the exchange.
    """
    cols = list(dict.fromkeys([*keys, *columns, ts]))
    projected = df.select(*cols)
    return latest_per_key(projected, keys, ts)
