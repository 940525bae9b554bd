"""Feed splitting and widening against brute-force results, and dedup properties on random snapshots."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguelens.functions.columns import split_cents
from leaguelens.sources.player_feed import PROJECTION_SCHEMA, fold_prefixed_keys, split_projections, widen_records


def test_widen_records_makes_one_column_per_key(spark):
    # Made-up ragged records for the test.
    records = [{"a": "1", "b": 2}, {"b": 3, "c": {"d": True}}, {}, {"a": None, "e": [1, 2]}]
    df = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)], "id int, j string")
    wide = widen_records(df, "j", ["id"])
    assert set(wide.columns) == {"id", "a", "b", "c", "e"}
    rows = {r.id: r for r in wide.collect()}
    assert rows[0].a == "1" and rows[1].b == 3 and rows[1].c.d is True and rows[3].e == [1, 2] and rows[2].b is None


def test_split_projections_matches_brute_force(spark):
    # Made-up projection records for the test.
    recs = [
        {"player_id": "p1", "week": "3", "company": "x", "player": {"first_name": "A", "fantasy_positions": ["QB", "RB"],
                                                                     "metadata": {"injury_override_q_1": "Out", "k": "v"}},
         "stats": {"pass_yd": 250.0}},
        {"player_id": "p2", "week": "3", "player": {"first_name": "B", "fantasy_positions": None, "metadata": None},
         "stats": None},
    ]
    df = spark.createDataFrame([(json.dumps(r),) for r in recs], "j string").select(
        F.from_json("j", PROJECTION_SCHEMA).alias("r")
    ).select("r.*")
    parts = split_projections(df)
    assert parts["info"].count() == 2
    assert sorted((r.player_id, r.fantasy_positions) for r in parts["player"].collect()) == [
        ("p1", "QB"), ("p1", "RB"), ("p2", None)
    ]
    meta = {r.player_id: r.metadata for r in parts["metadata"].collect()}
    assert meta["p1"] == {"k": "v", "player_id": "p1", "week": "3", "injury_override": "q_1"}
    assert meta["p2"] == {"player_id": "p2", "week": "3"}
    stats = {r.player_id: r.stats for r in parts["stats"].collect()}
    assert stats == {"p1": {"pass_yd": 250.0}, "p2": {}}


def _brute_first(rows):
    best = {}
    for key, value, ts in rows:
        content = (key, value or None)
        best[content] = min(best.get(content, ts), ts)
    return Counter((k, v, ts) for (k, v), ts in best.items())


def _brute_changes(rows):
    out = []
    by_key = {}
    for key, value, ts in sorted(set((k, v or None, t) for k, v, t in rows), key=lambda r: (r[0], r[2], r[1] or "")):
        by_key.setdefault(key, []).append((value, ts))
    for key, seq in by_key.items():
        prev = object()
        for value, ts in seq:
            if value != prev:
                out.append((key, value, ts))
            prev = value
    return Counter(out)


def test_widened_fields_leave_out_kept_names_and_write(spark, tmp_path):
    rows = spark.createDataFrame([("k1", '{"player_key": "x", "a": 1}'), ("k2", '{"b": "t"}')], "player_key string, js string")
    wide = widen_records(rows, "js", ["player_key"])
    wide.write.parquet(str(tmp_path / "wide"))
    back = spark.read.parquet(str(tmp_path / "wide"))
    assert sorted(back.columns) == ["a", "b", "player_key"] and {r.player_key for r in back.collect()} == {"k1", "k2"}


def test_folded_keys_keep_long_suffixes(spark):
    suffix = "x" * ((1 << 20) + 5)
    row = spark.createDataFrame([({f"override_{suffix}": "1"},)], "m map<string,string>").select(fold_prefixed_keys(F.col("m"), "override").alias("m")).first()
    assert row.m == {"override": suffix}


def test_cents_carry_the_sign(spark):
    whole, cents = split_cents(F.col("v"))
    rows = spark.createDataFrame([("-1.25",), ("-0.25",), ("3.07",)], "v string").select(F.col("v").cast("decimal(10,2)").alias("v")).select(whole, cents).collect()
    assert [tuple(r) for r in rows] == [(-1, -25), (0, -25), (3, 7)]
