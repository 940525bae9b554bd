"""Hand-worked cases for scoring, transactions, lineups, maintenance and column rules."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from builders import load, text_frame
from leaguelens.functions import slugify, split_cents
from leaguelens.operators.identity import assign_identity
from leaguelens.plans.lineups import lineup_entries
from leaguelens.plans.scoring import player_stats_points
from leaguelens.plans.transactions import league_transaction
from leaguelens.sources.calendar import assign_season, local_date, poll_week, week_containing
from leaguelens.sources.player_feed import fold_prefixed_keys, union_relaxed
from leaguelens.tables import Tables

L = "423.l.5"


def test_weighted_points(spark):
    stats = text_frame(
        spark,
        ["week", "player_key", "stat_id", "league_key", "stat_value", "total_points"],
        [
            ("1", "423.p.1", "4", L, "287", "11.48", load(1)),
            ("1", "423.p.1", "5", L, " 2.5 ", "11.48", load(1)),
            ("1", "423.p.1", "9", L, "9", "11.48", load(1)),
        ],
    )
    mods = text_frame(spark, ["league_key", "stat_id", "value"], [(L, "4", "0.04", load(0)), (L, "5", "1", load(0))])
    cats = text_frame(
        spark, ["stat_id", "game_key", "league_key", "display_name"],
        [("4", "423", None, "Pass Yds", load(0)), ("5", "423", None, "Pass TD", load(0)), ("9", "423", None, "Int", load(0))],
    )
    players = text_frame(spark, ["player_key", "league_key", "full_name"], [("423.p.1", L, "Made Up Player", load(0))])
    t = Tables.of(spark, player_stats=stats, stat_modifiers=mods, stat_categories=cats, players=players)
    got = {r.stat_id: r.fantasy_points for r in player_stats_points(t).collect()}
    assert got == {"4": Decimal("11.48"), "5": Decimal("3.00"), "9": Decimal("0.00")}


SLOT_FIELDS = ["player_destination_team_key", "player_destination_type", "player_key", "player_source_type", "player_type"]
MOVE_COLS = (
    ["transaction_key", "faab_bid", "league_key"]
    + [f"{f}_{i}" for i in range(1, 11) for f in SLOT_FIELDS]
    + ["status", "timestamp", "tradee_team_key", "tradee_team_name", "trader_team_key", "trader_team_name",
       "transaction_id", "type"]
)


def move(key, slots, type_, trader=None, tradee=None, status="successful"):
    row = {"transaction_key": f"{L}.tr.{key}", "league_key": L, "status": status, "timestamp": "1694600000",
           "type": type_, "trader_team_key": trader, "tradee_team_key": tradee}
    for i, slot in enumerate(slots, start=1):
        for f, v in zip(SLOT_FIELDS, slot):
            row[f"{f}_{i}"] = v
    return tuple(row.get(c) for c in MOVE_COLS) + (load(1),)


def test_transaction_documents(spark):
    t3, t1, t2 = f"{L}.t.3", f"{L}.t.1", f"{L}.t.2"
    rows = [
        move(1, [(t3, "team", "p.a", "waivers", "add"), (None, "waivers", "p.b", "team", "drop")], "add/drop"),
        move(2, [("", "waivers", "p.b", "team", "drop"), (t3, "team", "p.a", "freeagents", "add")], "add/drop"),
        move(3, [(t2, "team", "p.a", "team", "trade"), (t1, "team", "p.b", "team", "trade")], "trade", t1, t2),
        move(4, [(None, "freeagents", "p.b", "team", "drop")], "drop"),
    ]
    t = Tables.of(spark, roster_moves=text_frame(spark, MOVE_COLS, rows))
    got = {r.transaction_id.split(".")[-1]: r for r in league_transaction(t).collect()}
    assert got["1"].type == "waiver" and got["1"].adds == {"p.a": "3"} and got["1"].drops == {"p.b": None}
    assert got["1"].roster_ids == ["3"] and got["1"].status == "complete"
    assert got["2"].type == "free_agent" and got["2"].adds == {"p.a": "3"} and got["2"].drops == {"p.b": "3"}
    assert got["3"].type == "trade"
    assert got["3"].adds == {"p.a": "2", "p.b": "1"} and got["3"].drops == {"p.a": "2", "p.b": "1"}
    assert got["4"].type is None and got["4"].adds is None and got["4"].roster_ids == []
    # 1694600000 is Wednesday 13 September 2023, the first day of week 2.
    assert got["1"].leg == 2 and got["1"].waiver_budget == [None]


def test_slot_caps_keep_newest(spark):
    cols = ["week", "team_key", "player_key", "selected_position"]
    r = text_frame(
        spark, cols,
        [("1", f"{L}.t.1", "p.a", "QB", load(1)), ("1", f"{L}.t.1", "p.b", "QB", load(2)),
         ("1", f"{L}.t.1", "p.c", "K", load(2))],
    )
    got = [(x.player_key, x.starter_key) for x in lineup_entries(Tables.of(spark, rosters=r)).collect()]
    assert got == [("p.b", "p.b")]


def test_fold_override_keys(spark):
    df = spark.createDataFrame([({"injury_override_regular_2023_5": "Out", "x": "1"},), (None,)], "m map<string,string>")
    got = [r.f for r in df.select(fold_prefixed_keys(F.col("m")).alias("f")).collect()]
    assert got == [{"x": "1", "injury_override": "regular_2023_5"}, None]


def test_season_and_week_rules(spark):
    loads = spark.createDataFrame([(dt.datetime(2024, 2, 15, 12),), (dt.datetime(2025, 3, 1, 12),)], "inserted_timestamp timestamp_ntz")
    got = [(r.season, r.anchor.isoformat()) for r in assign_season(loads).orderBy("inserted_timestamp").collect()]
    assert got == [(2023, "2023-09-04"), (2025, "2025-09-01")]
    days = ["2023-09-05", "2023-09-06", "2023-09-11", "2023-09-12", "2023-09-13", "2024-01-08", "2024-01-10"]
    d = spark.createDataFrame([(x,) for x in days], "d string").select(F.to_date("d").alias("d"))
    weeks = [r.w for r in d.select(poll_week("d").alias("w")).collect()]
    assert weeks == [0, 1, 1, 0, 2, 18, 0]
    tuesday = d.where(F.col("d") == "2023-09-12").select(poll_week("d", include_tuesday=True).alias("w")).first().w
    assert tuesday == 1
    assert d.where(F.col("d") == "2023-09-12").select(week_containing("d").alias("w")).first().w == 1
    # 05:30 UTC on 13 September is still 12 September in Denver.
    ts = spark.createDataFrame([(dt.datetime(2023, 9, 13, 5, 30),)], "t timestamp_ntz")
    assert ts.select(local_date("t").alias("d")).first().d == dt.date(2023, 9, 12)


def test_slugs_and_cents(spark):
    df = spark.createDataFrame([("Pts Allow 35+", Decimal("1234.05")), ("2-PT", Decimal("0.50"))], "n string, p decimal(18,2)")
    whole, cents = split_cents("p")
    got = [(r.s, r.w, r.c) for r in df.select(slugify("n").alias("s"), whole.alias("w"), cents.alias("c")).collect()]
    assert got == [("pts_allow_35_", 1234, 5), ("2_pt", 0, 50)]


def test_identity_continues_after_supplied_ids(spark):
    df = spark.createDataFrame(
        [("b", 2, None), ("a", 9, None), ("a", 1, None), ("z", 1, 40)], "league_key string, m int, bracket_id bigint"
    )
    got = sorted((r.league_key, r.m, r.bracket_id) for r in assign_identity(df, "bracket_id", ["league_key"], ["m"]).collect())
    assert got == [("a", 1, 41), ("a", 9, 42), ("b", 2, 43), ("z", 1, 40)]


def test_union_relaxed_widens_types(spark):
    a = spark.createDataFrame([(1, "x")], "v int, s string")
    b = spark.createDataFrame([(2.5, 3)], "v double, n bigint")
    out = union_relaxed([a, b])
    assert dict(out.dtypes) == {"v": "double", "s": "string", "n": "bigint"}
    assert sorted(out.collect(), key=lambda r: r.v) == [(1.0, "x", None), (2.5, None, 3)]
