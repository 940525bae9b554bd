"""Points after a pickup, worked by hand (all keys made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from builders import load, text_frame
from leaguelens.plans.transactions import pickup_points
from leaguelens.tables import Tables, read_table

L, T1, T2 = "9.l.5", "9.l.5.t.1", "9.l.5.t.2"


def epoch(day: str) -> str:
    return str(int(dt.datetime.fromisoformat(day + "T12:00:00+00:00").timestamp()))


def moves_frame(spark, data_dir, rows):
    schema = read_table(spark, os.path.join(data_dir, "sf0.001"), "roster_moves").schema
    full = []
    for r in rows:
        row = {f.name: None for f in schema.fields}
        row.update(r)
        full.append(tuple(row[f.name] for f in schema.fields))
    return spark.createDataFrame(full, schema)


def test_pickup_points_by_hand(spark, data_dir):
    moves = moves_frame(
        spark,
        data_dir,
        [
            # week 1 of 2023 runs from Wednesday 6 September, so the 14th is in week 2
            {"transaction_key": "9.l.5.tr.1", "league_key": L, "type": "add/drop", "status": "successful",
             "timestamp": epoch("2023-09-14"), "inserted_timestamp": load(1),
             "player_key_1": "p1", "player_type_1": "add", "player_source_type_1": "freeagents",
             "player_destination_type_1": "team", "player_destination_team_key_1": T1,
             "player_key_2": "p0", "player_type_2": "drop", "player_source_type_2": "team",
             "player_destination_type_2": "waivers", "player_destination_team_key_2": ""},
            # before the season: no pickup week, nothing counted
            {"transaction_key": "9.l.5.tr.2", "league_key": L, "type": "add", "status": "successful",
             "timestamp": epoch("2023-07-01"), "inserted_timestamp": load(1),
             "player_key_1": "p2", "player_type_1": "add", "player_source_type_1": "freeagents",
             "player_destination_type_1": "team", "player_destination_team_key_1": T2},
        ],
    )
    rosters = text_frame(
        spark,
        ["week", "team_key", "player_key", "selected_position"],
        [
            ("1", T1, "p1", "BN", load(1)),  # before the pickup week
            ("2", T1, "p1", "RB", load(2)),
            ("3", T1, "p1", "BN", load(3)),
            ("2", T2, "p2", "QB", load(2)),
        ],
    )
    stats = text_frame(
        spark,
        ["week", "player_key", "stat_id", "league_key", "stat_value", "total_points"],
        [(w, p, "5", L, v, "", load(1)) for w, p, v in [("1", "p1", "5"), ("2", "p1", "10"), ("3", "p1", "7"), ("2", "p2", "9")]],
    )
    weights = text_frame(spark, ["league_key", "stat_id", "value"], [(L, "5", "1", load(0))])
    t = Tables.of(spark, roster_moves=moves, rosters=rosters, player_stats=stats, stat_modifiers=weights)
    got = {
        r.player_key: (r.team_key, r.pickup_week, r.weeks_rostered, r.started_weeks, r.started_points, r.rostered_points)
        for r in pickup_points(t).collect()
    }
    assert got == {
        "p1": (T1, 2, 2, 1, Decimal("10.00"), Decimal("17.00")),
        "p2": (T2, None, 0, 0, Decimal("0.00"), Decimal("0.00")),
    }


def test_trade_review_by_hand(spark, data_dir):
    from leaguelens.plans.transactions import trade_review

    moves = moves_frame(
        spark,
        data_dir,
        [
            {"transaction_key": "9.l.5.tr.3", "league_key": L, "type": "trade", "status": "successful",
             "timestamp": epoch("2023-09-14"), "inserted_timestamp": load(1),
             "trader_team_key": T1, "tradee_team_key": T2,
             "player_key_1": "p3", "player_type_1": "trade", "player_source_type_1": "team",
             "player_destination_type_1": "team", "player_destination_team_key_1": T2,
             "player_key_2": "p4", "player_type_2": "trade", "player_source_type_2": "team",
             "player_destination_type_2": "team", "player_destination_team_key_2": T1},
        ],
    )
    rosters = text_frame(
        spark,
        ["week", "team_key", "player_key", "selected_position"],
        [
            ("1", T1, "p3", "RB", load(1)),  # still with the old team
            ("2", T2, "p3", "RB", load(2)),
            ("3", T2, "p3", "BN", load(3)),
            ("3", T1, "p4", "WR", load(3)),
        ],
    )
    stats = text_frame(
        spark,
        ["week", "player_key", "stat_id", "league_key", "stat_value", "total_points"],
        [(w, p, "5", L, v, "", load(1)) for w, p, v in [("1", "p3", "20"), ("2", "p3", "10"), ("3", "p3", "7"), ("3", "p4", "6")]],
    )
    weights = text_frame(spark, ["league_key", "stat_id", "value"], [(L, "5", "1", load(0))])
    t = Tables.of(spark, roster_moves=moves, rosters=rosters, player_stats=stats, stat_modifiers=weights)
    got = {
        r.team_key: (r.trade_week, r.players_received, r.started_points, r.rostered_points, r.started_margin)
        for r in trade_review(t).collect()
    }
    d = Decimal
    assert got == {
        T2: (2, 1, d("10.00"), d("17.00"), d("4.00")),
        T1: (2, 1, d("6.00"), d("6.00"), d("-4.00")),
    }
