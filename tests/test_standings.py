"""Standings, streaks and their invariants."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from builders import MATCHUP_COLS, load, team, teams_frame, text_frame
from leaguelens.plans.standings import all_play_record, head_to_head, roster_streaks, weekly_rankings
from leaguelens.rules import LeagueRules
from leaguelens.tables import Tables, load_tables

L = "423.l.7"


def four_team_league(spark):
    m = text_frame(
        spark,
        MATCHUP_COLS,
        [
            ("1", team(L, 1), team(L, 2), L, "10.00", "20.00", "", load(1)),  # stale poll
            ("1", team(L, 1), team(L, 2), L, "100.00", "90.00", team(L, 1), load(2)),
            ("1", team(L, 3), team(L, 4), L, "80.00", "70.00", "", load(2)),
            ("2", team(L, 1), team(L, 3), L, "60.50", "110.25", team(L, 3), load(3)),
            ("2", team(L, 2), team(L, 4), L, "95.00", "95.00", None, load(3)),
        ],
    )
    return Tables.of(spark, matchups=m, teams=teams_frame(spark, L, 4, range(1, 3), load(0)))


def test_hand_worked_standings(spark):
    t = four_team_league(spark)
    wr = weekly_rankings(t, LeagueRules(top_n=2))
    got = {
        (r.week, int(r.team_key.split(".")[-1])): (
            r.points_rank, r.week_wins, r.running_total_wins, r.running_points_for, r.overall_rank
        )
        for r in wr.collect()
    }
    assert got == {
        (1, 1): (1, 2, 2, Decimal("100.00"), 1),
        (1, 2): (2, 1, 1, Decimal("90.00"), 2),
        (1, 3): (3, 1, 1, Decimal("80.00"), 3),
        (1, 4): (4, 0, 0, Decimal("70.00"), 4),
        (2, 1): (4, 0, 2, Decimal("160.50"), 3),
        (2, 2): (2, 1, 2, Decimal("185.00"), 2),
        (2, 3): (1, 2, 3, Decimal("190.25"), 1),
        (2, 4): (2, 1, 1, Decimal("165.00"), 4),
    }


def test_hand_worked_streaks(spark):
    t = four_team_league(spark)
    s = roster_streaks(t, weekly_rankings(t, LeagueRules(top_n=2)))
    got = {(r.week, int(r.team_key.split(".")[-1])): (r.record, r.streak) for r in s.collect()}
    assert got == {
        (1, 1): ("W", "1W"), (1, 2): ("L", "1L"), (1, 3): ("W", "1W"), (1, 4): ("L", "1L"),
        (2, 1): ("WL", "1L"), (2, 2): ("LL", "2L"), (2, 3): ("WW", "2W"), (2, 4): ("LL", "2L"),
    }


def test_results_add_up(spark, sf_small):
    wr = weekly_rankings(load_tables(spark, sf_small))
    bad = wr.where(F.col("week_wins") + F.col("week_losses") != 2).count()
    assert bad == 0
    per_team = wr.groupBy("league_key", "team_key").agg(
        F.max("running_total_wins").alias("w"), F.max("running_total_losses").alias("l"), F.count("*").alias("n")
    )
    assert per_team.where(F.col("w") + F.col("l") != 2 * F.col("n")).count() == 0
    sums = wr.groupBy("league_key", "week").agg(F.sum("points_for").alias("pf"), F.sum("points_against").alias("pa"))
    assert sums.where(~F.col("pf").eqNullSafe(F.col("pa"))).count() == 0


def test_other_leagues_do_not_change_a_league(spark):
    t = four_team_league(spark)
    other = "414.l.9"
    extra = text_frame(spark, MATCHUP_COLS, [("1", team(other, 1), team(other, 2), other, "500.00", "1.00", "", load(5))])
    t2 = Tables.of(spark, matchups=t.matchups.unionByName(extra), teams=t.teams)
    a = sorted(weekly_rankings(t).collect())
    b = sorted(r for r in weekly_rankings(t2).collect() if r.league_key == L)
    assert a == b


def test_hand_worked_all_play_record(spark):
    t = four_team_league(spark)
    rows = all_play_record(t).collect()
    got = {
        (r.week, int(r.team_key.split(".")[-1])): (
            r.all_play_wins, r.all_play_losses, r.all_play_ties,
            r.running_all_play_wins, r.running_all_play_losses, r.running_all_play_ties, r.running_h2h_wins,
        )
        for r in rows
    }
    assert got == {
        (1, 1): (3, 0, 0, 3, 0, 0, 1),
        (1, 2): (2, 1, 0, 2, 1, 0, 0),
        (1, 3): (1, 2, 0, 1, 2, 0, 1),
        (1, 4): (0, 3, 0, 0, 3, 0, 0),
        (2, 1): (0, 3, 0, 3, 3, 0, 1),
        (2, 2): (1, 1, 1, 3, 2, 1, 0),
        (2, 3): (3, 0, 0, 4, 2, 0, 2),
        (2, 4): (1, 1, 1, 1, 4, 1, 0),
    }
    pct = {(r.week, int(r.team_key.split(".")[-1])): r.all_play_pct for r in rows}
    assert abs(pct[(2, 2)] - 3.5 / 6) < 1e-12 and abs(pct[(2, 4)] - 1.5 / 6) < 1e-12


def test_all_play_record_adds_no_shuffle_to_the_standings(spark):
    t = four_team_league(spark)
    wr = weekly_rankings(t)
    count = lambda df: df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")
    assert count(all_play_record(t, wr)) == count(wr)


def test_hand_worked_head_to_head(spark):
    num = lambda k: int(k.split(".")[-1])
    got = {
        (num(r.team_key), num(r.opponent_key)): (r.games, r.wins, r.losses, r.points_for, r.points_against, r.last_week)
        for r in head_to_head(four_team_league(spark)).collect()
    }
    d = Decimal
    assert got == {
        (1, 2): (1, 1, 0, d("100.00"), d("90.00"), 1),
        (2, 1): (1, 0, 1, d("90.00"), d("100.00"), 1),
        (3, 4): (1, 1, 0, d("80.00"), d("70.00"), 1),
        (4, 3): (1, 0, 1, d("70.00"), d("80.00"), 1),
        (1, 3): (1, 0, 1, d("60.50"), d("110.25"), 2),
        (3, 1): (1, 1, 0, d("110.25"), d("60.50"), 2),
        (2, 4): (1, 0, 1, d("95.00"), d("95.00"), 2),  # a tie is a loss for both
        (4, 2): (1, 0, 1, d("95.00"), d("95.00"), 2),
    }


def test_manager_career_over_two_equal_leagues_doubles_one_season(spark):
    from leaguelens.plans.standings import manager_career, team_season_summary

    one = four_team_league(spark)
    other = "423.l.8"
    swap = lambda c: F.regexp_replace(c, L.replace(".", r"\."), other)
    m2 = one.matchups.select(*[swap(c).alias(c) if c != "inserted_timestamp" else F.col(c) for c in one.matchups.columns])
    t2 = one.teams.select(*[swap(c).alias(c) if c != "inserted_timestamp" else F.col(c) for c in one.teams.columns])
    both = Tables.of(spark, matchups=one.matchups.unionByName(m2), teams=one.teams.unionByName(t2))

    season = {r.team_key: r for r in team_season_summary(one).collect()}
    career = {r.manager_id: r for r in manager_career(both).collect()}
    assert set(career) == {f"m{i}" for i in range(1, 5)}
    for i in range(1, 5):
        s, c = season[team(L, i)], career[f"m{i}"]
        assert (c.team_seasons, c.weeks, c.h2h_wins) == (2, 2 * s.weeks, 2 * s.h2h_wins)
        assert (c.points_for, c.points_against) == (2 * s.points_for, 2 * s.points_against)
        assert (c.best_final_rank, c.first_places) == (s.final_rank, 2 * (s.final_rank == 1))
        assert c.manager_name == f"manager {i}"


def test_manager_rivalries_follow_managers_across_leagues(spark):
    from leaguelens.plans.standings import manager_rivalries

    one = four_team_league(spark)
    other = "423.l.8"
    swap = lambda c: F.regexp_replace(c, L.replace(".", r"\."), other)
    m2 = one.matchups.select(*[swap(c).alias(c) if c != "inserted_timestamp" else F.col(c) for c in one.matchups.columns])
    t2 = one.teams.select(*[swap(c).alias(c) if c != "inserted_timestamp" else F.col(c) for c in one.teams.columns])
    both = Tables.of(spark, matchups=one.matchups.unionByName(m2), teams=one.teams.unionByName(t2))

    num = lambda k: int(k.split(".")[-1])
    once = {(num(r.team_key), num(r.opponent_key)): r for r in head_to_head(one).collect()}
    got = {(int(r.manager_id[1:]), int(r.opponent_manager_id[1:])): r for r in manager_rivalries(both).collect()}
    assert set(got) == set(once)
    for pair, h in once.items():
        r = got[pair]
        assert (r.games, r.wins, r.losses) == (2 * h.games, 2 * h.wins, 2 * h.losses)
        assert (r.points_for, r.points_against) == (2 * h.points_for, 2 * h.points_against)


def test_score_corrections_by_hand(spark):
    from decimal import Decimal

    from builders import load, text_frame
    from leaguelens.plans.standings import score_corrections
    from leaguelens.tables import Tables

    a, b = "9.l.1.t.1", "9.l.1.t.2"
    polls = [("90", "80", "midevent"), ("101.5", "100", "postevent"), ("101.50", "100", "postevent"), ("", "100", "postevent"),
             ("99", "100", "postevent"), ("101.5", "100", "postevent"), ("102", "100", "postevent")]
    matchups = text_frame(
        spark,
        ["week", "team_1_key", "team_2_key", "league_key", "team_1_points", "team_2_points", "status"],
        [("3", a, b, "9.l.1", p1, p2, status, load(n)) for n, (p1, p2, status) in enumerate(polls)],
    )
    rows = sorted(score_corrections(Tables.of(spark, matchups=matchups)).collect(), key=lambda r: r.corrected_at)
    assert [(r.corrected_at, r.team_1_before, r.team_1_after, r.lead_changed) for r in rows] == [
        (load(4), Decimal("101.50"), Decimal("99.00"), True),
        (load(5), Decimal("99.00"), Decimal("101.50"), True),
        (load(6), Decimal("101.50"), Decimal("102.00"), False),
    ]
