"""Window operators: ranks, running totals, previous values, runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_desc(by: Sequence[str], measure: str | Column) -> Column:
    """Rank with gaps, highest first, NULL ranked first (SQL DESC order)."""
    m = F.col(measure) if isinstance(measure, str) else measure
    return F.rank().over(Window.partitionBy(*by).orderBy(m.desc_nulls_first()))


def running_sum(by: Sequence[str], order: str, col: str | Column) -> Column:
    """Cumulative sum over a ROWS frame, up to and including the current row."""
    c = F.col(col) if isinstance(col, str) else col
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.sum(c).over(w)


def run_lengths(df: DataFrame, by: Sequence[str], order: str, value: str, out: str = "run_length") -> DataFrame:
    """Length of the current run of equal ``value`` at each row.

    A change flag (value differs from the previous row) summed cumulatively
    gives a run id; the row number within (group, run id) is the position in
    the run.  No self-join.
    """
    w = Window.partitionBy(*by).orderBy(order)
    changed = F.when(F.lag(value).over(w).eqNullSafe(F.col(value)), 0).otherwise(1)
    run_w = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    with_run = df.withColumn("_chg", changed).withColumn("_run", F.sum("_chg").over(run_w))
    pos_w = Window.partitionBy(*by, "_run").orderBy(order)
    return with_run.withColumn(out, F.row_number().over(pos_w)).drop("_chg", "_run")


def running_concat(by: Sequence[str], order: str, col: str) -> Column:
    """Cumulative concatenation such as 'WWL', over a ROWS frame."""
    w = Window.partitionBy(*by).orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.array_join(F.collect_list(col).over(w), "")
