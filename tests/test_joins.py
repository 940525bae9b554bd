"""Backfill and size-checked broadcast against brute force (all values made up for the tests)."""

from __future__ import annotations

from pyspark.sql import functions as F

from builders import load
from leaguelens.operators.joins import backfill, bounded_broadcast

ROWS = [
    ("1", "Pass Yds", load(1)),
    ("1", "", load(2)),  # blank: filled from the newest non-blank
    ("1", "PY", load(3)),
    ("2", None, load(1)),  # NULL: filled
    ("2", "Rush", load(1)),
    ("2", "Ru", load(1)),  # tie on load time: the greater text fills
    ("3", "", load(4)),  # no donor: stays blank
    ("3", None, load(5)),  # no donor: stays NULL
    (None, "", load(1)),  # NULL key: never filled
    ("04", None, load(2)),  # numeric key 4 matches donor "4"
    ("4", "Rec", load(1)),
]


def brute_force(rows):
    def num(k):
        return None if k is None else int(k)

    out = []
    for key, abbr, ts in rows:
        if abbr:
            out.append((key, abbr, ts))
            continue
        donors = [(d_ts, d_abbr) for d_key, d_abbr, d_ts in rows if d_abbr and num(key) is not None and num(d_key) == num(key)]
        out.append((key, max(donors)[1] if donors else abbr, ts))
    return sorted(out, key=repr)


def test_backfill_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, "stat_id string, abbr string, inserted_timestamp timestamp_ntz")
    got = backfill(df, F.col("stat_id").cast("int"), "abbr")
    assert got.columns == df.columns
    assert sorted([tuple(r) for r in got.collect()], key=repr) == brute_force(ROWS)


def test_backfill_keeps_every_row_with_repeated_donors(spark):
    rows = [("1", "", load(0))] + [("1", "X", load(1))] * 50
    df = spark.createDataFrame(rows, "stat_id string, abbr string, inserted_timestamp timestamp_ntz")
    got = backfill(df, F.col("stat_id").cast("int"), "abbr")
    assert got.count() == len(rows)
    assert got.where("abbr = 'X'").count() == len(rows)


def test_bounded_broadcast_marks_only_small_sides(spark):
    small = spark.range(10)
    large = spark.range(30)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in plan(spark.range(100).join(bounded_broadcast(small, max_rows=20), "id"))
    assert "broadcast" not in plan(spark.range(100).join(bounded_broadcast(large, max_rows=20), "id"))


def test_sort_rows_puts_null_largest_in_both_directions(spark):
    from leaguelens.operators.reshape import sort_rows

    rows = [(1, "b"), (None, "a"), (2, None), (1, None), (None, None), (2, "a")]
    df = spark.createDataFrame(rows, "n int, s string").repartition(3)
    got = [tuple(r) for r in sort_rows(df, [("n", "asc"), ("s", "desc")]).collect()]

    def key(row):
        n, s = row
        # NULL is the largest value: last when ascending, first when descending
        return ((n is None, n if n is not None else 0), (s is not None, tuple(-ord(ch) for ch in s) if s else ()))

    assert got == sorted(rows, key=key)
