"""Periods of time: when a value held, what held at a time, and which period holds a day."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity(df: DataFrame, keys: Sequence[str], values: Sequence[str], at: str) -> DataFrame:
    """The longest periods over which all ``values`` of a key stay equal, from rows that state them as of ``at``.

    ``df`` has one row for each key and ``at``.  Returns keys, values, ``valid_from`` and ``valid_to``, when the next period starts; NULL
    for the last one.  A value that comes back after another one starts a new period.
    """
    order = Window.partitionBy(*keys).orderBy(at)
    held = F.struct(*values)
    changes = df.select(*keys, *values, F.col(at).alias("valid_from"), F.lag(held).over(order).eqNullSafe(held).alias("_same"))
    after = Window.partitionBy(*keys).orderBy("valid_from")
    return changes.where(~F.col("_same")).drop("_same").withColumn("valid_to", F.lead("valid_from").over(after))


def as_of(periods: DataFrame, time: Column) -> DataFrame:
    """The rows that held at ``time``."""
    return periods.where((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time)))


def join_period(df: DataFrame, periods: DataFrame, keys: Sequence[str], day: str, first: str, last: str, name: str) -> DataFrame:
    """``df`` with the smallest ``name`` among the periods of its keys that hold ``day``, both ends included; else NULL.

    Periods are filed under each of their days, so this is a join on equal keys however they lie, overlap or leave gaps.
    Rows of ``df`` are never repeated or dropped.
    """
    dated = periods.where(F.col(first) <= F.col(last)).select(*keys, name, F.explode(F.sequence(first, last)).alias(day))
    return df.join(dated.groupBy(*keys, day).agg(F.min(name).alias(name)), [*keys, day], "left")
