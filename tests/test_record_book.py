"""Records and waiver lists with hand-worked values; all leagues are made up for the tests."""

from __future__ import annotations

from decimal import Decimal
from itertools import product

from builders import MATCHUP_COLS, load, teams_frame, text_frame
from leaguelens.plans.odds import playoff_odds
from leaguelens.plans.records import record_book
from leaguelens.tables import Tables


def test_records_over_linked_seasons(spark):
    leagues = text_frame(spark, ["league_key", "season", "renew", "renewed"], [("1.l.1", "2022", "", "2_5", load(0)), ("2.l.5", "2023", "1_1", "", load(0))])
    old, new = "1.l.1.t.", "2.l.5.t."
    games = [
        ("1", old + "1", old + "2", "1.l.1", "postevent", "100.5", "90", load(1)),
        ("2", old + "1", old + "2", "1.l.1", "postevent", "80", "80", load(1)),  # a tie ends the run
        ("3", old + "1", old + "2", "1.l.1", "midevent", "500", "1", load(1)),  # not finished
        ("1", new + "1", new + "2", "2.l.5", "postevent", "70", "100.5", load(1)),
        ("2", new + "1", new + "2", "2.l.5", "postevent", "95", "96", load(1)),
        ("3", new + "1", new + "2", "2.l.5", "postevent", "", "96", load(1)),  # no score
    ]
    columns = ["week", "team_1_key", "team_2_key", "league_key", "status", "team_1_points", "team_2_points"]
    rows = record_book(Tables.of(spark, leagues=leagues, matchups=text_frame(spark, columns, games))).collect()
    assert {r.chain_root for r in rows} == {"1.l.1"}
    assert sorted((r.record, r.team_key, r.opponent_key, r.week, r.value) for r in rows) == [
        ("closest_win", new + "2", new + "1", 2, Decimal("1.00")),
        ("highest_losing_score", new + "1", new + "2", 2, Decimal("95.00")),
        ("highest_score", old + "1", old + "2", 1, Decimal("100.50")),
        ("highest_score", new + "2", new + "1", 1, Decimal("100.50")),
        ("longest_win_run", new + "2", None, 2, Decimal("2.00")),
        ("lowest_score", new + "1", new + "2", 1, Decimal("70.00")),
        ("widest_win", new + "2", new + "1", 1, Decimal("30.50")),
    ]


def test_playoff_odds_match_every_outcome(spark):
    """With one week left, the simulated odds are those of all equally likely score combinations."""
    league, last = "1.l.1", 3
    scores = {1: [100, 60], 2: [90, 70], 3: [80, 95], 4: [65, 85]}
    key = lambda n: f"{league}.t.{n}"
    games, totals = [], {n: [0, sum(s)] for n, s in scores.items()}
    for week, pairs in {1: [(1, 2), (3, 4)], 2: [(1, 3), (2, 4)], 3: [(1, 4), (2, 3)]}.items():
        for a, b in pairs:
            # the real scores of the last week play no part in the odds before it
            pa, pb = (scores[a][week - 1], scores[b][week - 1]) if week < last else (999, 1)
            games.append((str(week), key(a), key(b), league, str(pa), str(pb), "", load(week)))
            if week < last:
                totals[a if pa > pb else b][0] += 1
    settings = text_frame(spark, ["league_key", "playoff_start_week", "num_playoff_teams"], [(league, "4", "2", load(0))])
    tables = Tables.of(spark, settings=settings, matchups=text_frame(spark, MATCHUP_COLS, games), teams=teams_frame(spark, league, 4, range(1, 4), load(0)))
    odds = {(r.week, int(r.team_key[-1])): r.playoff_odds for r in playoff_odds(tables).collect()}
    want = dict.fromkeys(scores, 0.0)
    for drawn in product(*scores.values()):
        p = dict(zip(scores, drawn))
        won = {n: p[n] > p[o] for n, o in {1: 4, 4: 1, 2: 3, 3: 2}.items()}
        for n in sorted(scores, key=lambda n: (-totals[n][0] - won[n], -totals[n][1] - p[n], n))[:2]:
            want[n] += 1 / 16
    assert all(abs(odds[2, n] - want[n]) < 0.05 for n in scores)
    assert sorted(odds[3, n] for n in scores) == [0, 0, 1, 1]
