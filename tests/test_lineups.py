"""Lineup review: starter and bench points against a brute-force count (all keys made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from leaguelens.plans.lineups import bench_summary

SCHEMA = (
    "league_id string, week int, team_key string, roster_id int, player_key string, "
    "selected_position string, starter_key string, total_points decimal(18,2)"
)


def entry(week, team, player, pos, pts):
    starter = None if pos in ("BN", "IR") else player
    return ("9.l.1", week, f"9.l.1.t.{team}", team, player, pos, starter, None if pts is None else Decimal(pts))


ROWS = [
    # a normal week: bench RB beats the weaker starter, the tie does not count, IR is neither side
    entry(1, 1, "p1", "QB", "20.00"),
    entry(1, 1, "p2", "RB", "5.50"),
    entry(1, 1, "p3", "BN", "7.00"),
    entry(1, 1, "p4", "BN", "5.50"),
    entry(1, 1, "p5", "IR", "30.00"),
    entry(1, 1, "p6", "BN", None),
    # a starter without points and a player kept under two positions
    entry(1, 2, "p7", "WR", None),
    entry(1, 2, "p8", "WR", "3.00"),
    entry(1, 2, "p8", "BN", "3.00"),
    entry(1, 2, "p9", "BN", "-1.25"),
    # nobody scored: zero sums, no weakest starter, nothing beats it
    entry(1, 3, "p10", "QB", None),
    entry(1, 3, "p11", "BN", None),
    # only a bench
    entry(2, 3, "p12", "BN", "4.00"),
    # a null week is a week of its own
    entry(None, 3, "p13", "TE", "1.00"),
    entry(None, 3, "p14", "BN", "2.00"),
]


def brute_force(rows):
    out = {}
    for key in {(r[0], r[1], r[2], r[3]) for r in rows}:
        mine = [r for r in rows if (r[0], r[1], r[2], r[3]) == key]
        starters = [r[7] for r in mine if r[6] is not None and r[7] is not None]
        bench = [r[7] for r in mine if r[5] == "BN" and r[7] is not None]
        weakest = min(starters) if starters else None
        better = sum(1 for p in bench if weakest is not None and p > weakest)
        out[key] = (sum(starters, Decimal("0")), sum(bench, Decimal("0")), weakest, better)
    return out


def test_bench_summary_matches_brute_force(spark):
    df = bench_summary(spark.createDataFrame(ROWS, SCHEMA))
    got = {
        (r.league_id, r.week, r.team_key, r.roster_id): (
            r.starter_points, r.bench_points, r.weakest_starter_points, r.bench_better
        )
        for r in df.collect()
    }
    assert df.count() == len(got)
    assert got == brute_force(ROWS)
    assert got[("9.l.1", 1, "9.l.1.t.1", 1)] == (Decimal("25.50"), Decimal("12.50"), Decimal("5.50"), 1)
    assert got[("9.l.1", 1, "9.l.1.t.3", 3)] == (Decimal("0"), Decimal("0"), None, 0)


def test_bench_summary_shuffles_once(spark):
    df = bench_summary(spark.createDataFrame(ROWS, SCHEMA).repartition(3))
    plan = df._jdf.queryExecution().executedPlan().toString()
    # one exchange for the team-week partitioning (the test input adds one round-robin repartition)
    assert plan.count("Exchange hashpartitioning") <= 1


def test_optimal_lineup_by_hand(spark):
    from builders import load, text_frame
    from leaguelens.plans.lineups import optimal_lineup
    from leaguelens.tables import Tables

    league, team = "9.l.5", "9.l.5.t.1"
    # (player, selected slot, primary position, points or None)
    players = [
        ("q1", "QB", "QB", 20), ("q2", "BN", "QB", 25),
        ("r1", "RB", "RB", 10), ("r2", "RB", "RB", 5), ("r3", "BN", "RB", 12), ("r4", "BN", "RB", 8),
        ("w1", "WR", "WR", 7), ("w2", "WR", "WR", 6), ("w3", "BN", "WR", 9),
        ("t1", "TE", "TE", 3), ("t2", "BN", "TE", 4),
        ("d1", "DEF", "DEF", 2),
        ("f1", "W/R/T", "RB", 1), ("f2", "W/R/T", "WR", None),
        ("i1", "IR", "RB", 50),  # injured reserve can never start
    ]
    rosters = text_frame(
        spark,
        ["week", "team_key", "player_key", "selected_position", "primary_position"],
        [("1", team, p, slot, pos, load(1)) for p, slot, pos, _ in players],
    )
    stats = text_frame(
        spark,
        ["week", "player_key", "stat_id", "league_key", "stat_value", "total_points"],
        [("1", p, "5", league, str(pts), "", load(1)) for p, _, _, pts in players if pts is not None],
    )
    weights = text_frame(spark, ["league_key", "stat_id", "value"], [(league, "5", "1", load(0))])
    t = Tables.of(spark, rosters=rosters, player_stats=stats, stat_modifiers=weights)
    [row] = optimal_lineup(t).collect()
    # best: q2 25, r3 12, r1 10, w3 9, w1 7, t2 4, d1 2, flex r4 8 and w2 6
    # started: q1 20, r1 10, r2 5, w1 7, w2 6, t1 3, d1 2, f1 1, f2 nothing
    assert (row.week, row.roster_id) == (1, 1)
    assert (row.optimal_points, row.started_points, row.points_left) == (Decimal("83.00"), Decimal("54.00"), Decimal("29.00"))


def test_reports_of_a_player_moved_during_the_week(spark):
    from builders import load, text_frame
    from leaguelens.plans.lineups import bench_points, optimal_lineup, position_points
    from leaguelens.tables import Tables

    league, team = "9.l.6", "9.l.6.t.1"
    # r1 moves from the bench into the lineup; the started defence has no points and the benched one lost some
    slots = [("r1", "BN", "RB", 1), ("r1", "RB", "RB", 2), ("d1", "DEF", "DEF", 1), ("d2", "BN", "DEF", 1)]
    rosters = text_frame(
        spark,
        ["week", "team_key", "player_key", "selected_position", "primary_position"],
        [("1", team, p, slot, pos, load(n)) for p, slot, pos, n in slots],
    )
    stats = text_frame(
        spark,
        ["week", "player_key", "stat_id", "league_key", "stat_value", "total_points"],
        [("1", p, "5", league, points, "", load(1)) for p, points in (("r1", "10"), ("d2", "-3"))],
    )
    weights = text_frame(spark, ["league_key", "stat_id", "value"], [(league, "5", "1", load(0))])
    t = Tables.of(spark, rosters=rosters, player_stats=stats, stat_modifiers=weights)
    [review], [slot], [best] = bench_points(t).collect(), position_points(t).collect(), optimal_lineup(t).collect()
    assert (review.starter_points, review.bench_points) == (Decimal("10.00"), Decimal("-3.00"))
    assert (slot.rb_points, slot.bench_points) == (Decimal("10.00"), Decimal("-3.00"))
    assert (best.optimal_points, best.started_points, best.points_left) == (Decimal("10.00"), Decimal("10.00"), Decimal("0.00"))


def test_position_points_add_up_to_the_bench_summary(spark, data_dir):
    import os

    from leaguelens.plans.lineups import SLOT_COLUMNS, bench_points, position_points
    from leaguelens.tables import load_tables

    team_week = ["league_id", "week", "team_key", "roster_id"]
    for folder in ("sf0.001", "odd"):
        t = load_tables(spark, os.path.join(data_dir, folder))
        slots = position_points(t)
        started = sum((slots[c] for c in SLOT_COLUMNS.values() if c != "bench_points"), Decimal("0"))
        summary = bench_points(t).withColumnRenamed("bench_points", "summary_bench")
        left = slots.select(*team_week, started.alias("started"), "bench_points").alias("l")
        right = summary.alias("r")
        # a NULL week (unparsable text) is a team-week of its own, so keys match NULL-safely
        cond = [F.col(f"l.{k}").eqNullSafe(F.col(f"r.{k}")) for k in team_week]
        both = left.join(right, cond, "full")
        assert both.count() == slots.count() == summary.count()
        assert both.where("started <> starter_points or bench_points <> summary_bench").count() == 0
