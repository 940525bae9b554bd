"""Season points per player and draft value, worked by hand (all keys made up for the tests)."""

from __future__ import annotations

from decimal import Decimal

from builders import load, text_frame
from leaguelens.plans.scoring import player_season_points
from leaguelens.tables import Tables

L = "9.l.5"
STAT_COLS = ["week", "player_key", "stat_id", "league_key", "stat_value", "total_points"]


def season_league(spark):
    stats = text_frame(
        spark,
        STAT_COLS,
        [
            ("1", "p1", "4", L, "250", "", load(1)),  # 250 x 0.04 = 10
            ("1", "p1", "5", L, "2", "", load(1)),  # 2 x 4 = 8
            ("2", "p1", "4", L, "300", "", load(1)),  # stale poll, replaced below
            ("2", "p1", "4", L, "100", "", load(2)),  # 4
            ("2", "p1", "6", L, "10", "", load(2)),  # unweighted stat: 0
            ("3", "p1", "4", L, "450", "", load(3)),  # 18, ties week 1
            ("1", "p2", "5", L, "10", "", load(1)),  # 40
            ("2", "p3", "6", L, "5", "", load(2)),  # 0
            ("2", "p4", "5", L, "", "", load(2)),  # blank value: no points
        ],
    )
    weights = text_frame(
        spark,
        ["league_key", "stat_id", "value"],
        [(L, "4", "0.04", load(0)), (L, "5", "4", load(0)), (L, "6", "", load(0))],
    )
    picks = text_frame(
        spark,
        ["player_key", "league_key", "pick", "round", "team_key"],
        [
            ("p1", L, "1", "1", f"{L}.t.1", load(0)),
            ("p3", L, "5", "1", f"{L}.t.2", load(0)),  # stale pick, replaced below
            ("p3", L, "2", "1", f"{L}.t.2", load(1)),
            ("p2", L, "3", "2", f"{L}.t.1", load(0)),
            ("p9", L, "4", "2", f"{L}.t.2", load(0)),  # never scored
        ],
    )
    return Tables.of(spark, player_stats=stats, stat_modifiers=weights, draft_results=picks)


def test_player_season_points_by_hand(spark):
    got = {
        r.player_key: (r.season_points, r.weeks_scored, r.best_week, r.best_points, r.points_rank)
        for r in player_season_points(season_league(spark)).collect()
    }
    d = Decimal
    assert got == {
        "p1": (d("40.00"), 3, 1, d("18.00"), 1),  # best-week tie goes to the earlier week
        "p2": (d("40.00"), 1, 1, d("40.00"), 1),  # equal season totals share a rank
        "p3": (d("0.00"), 1, 2, d("0.00"), 3),
        "p4": (None, 0, None, None, 4),  # no points ranks last
    }
