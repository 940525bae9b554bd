"""Standings as of any load time, and the player market by announced weeks.  All responses are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import random
import statistics
from decimal import Decimal

from builders import load
from leaguelens.operators.periods import as_of, join_period, validity
from leaguelens.plans.history import standings_history
from leaguelens.plans.market import player_market
from leaguelens.session import work_folder
from leaguelens.sources.landed import write_rows
from pyspark.sql import functions as F

SCHEMA = "response_file string, endpoint string, season string, league_key string, week string, payload string, inserted_timestamp timestamp_ntz"


def landed(spark, rows):
    """Rows of (file, endpoint, week, payload, load number), landed."""
    files = spark.createDataFrame([(f, e, "2021", "1.l.1", w, p if isinstance(p, str) else json.dumps(p), load(n)) for f, e, w, p, n in rows], SCHEMA)
    return write_rows(files, work_folder(spark, "rows"))


def game(week, a, b, pa, pb, winner=None, league="1.l.1"):
    row = {"team_1_key": f"{league}.t.{a}", "team_2_key": f"{league}.t.{b}", "team_1_points": pa, "team_2_points": pb, "winner_team_key": winner and f"{league}.t.{winner}"}
    return row if week is None else {**row, "week": week}


def rank(values, value):
    return 1 + sum(v > value for v in values)


def standings(results):
    """(league, week, team) to points, wins, running points and rank, by hand from (load, file, place, game) rows."""
    games = {}
    for *_, g in sorted(results, key=lambda r: r[:3]):
        if int(g["week"]) > 0:
            games[int(g["week"]), g["team_1_key"], g["team_2_key"]] = g
    lines = {}
    for (week, a, b), g in games.items():
        pa, pb = Decimal(g["team_1_points"]), Decimal(g["team_2_points"])
        for team, mine, theirs in ((a, pa, pb), (b, pb, pa)):
            won = g["winner_team_key"] == team if g["winner_team_key"] else mine > theirs
            lines[team.rsplit(".", 2)[0], week, team] = (mine, won)
    out = {}
    for league, week in {k[:2] for k in lines}:
        points = {k[2]: v[0] for k, v in lines.items() if k[:2] == (league, week)}
        total = {}
        for team in points:
            so_far = [(k, v) for k, v in lines.items() if k[0] == league and k[2] == team and k[1] <= week]
            wins = sum(won + (rank([v[0] for j, v in lines.items() if j[:2] == k[:2]], mine) <= 5) for k, (mine, won) in so_far)
            total[team] = wins, sum(v[0] for _, v in so_far)
        ranks = {t: (rank([x[0] for x in total.values()], w), rank([x[1] for x in total.values()], p)) for t, (w, p) in total.items()}
        for team, (wins, run) in total.items():
            out[league, week, team] = points[team], wins, run, 1 + sum(r < ranks[team] for r in ranks.values())
    return out


def test_standings_as_of_every_load(spark):
    rng = random.Random(4)
    rows, results = [], []
    for n in range(14):
        week = None if n % 5 == 0 else str(1 + n // 5)
        # few different scores, so that corrections are often taken back
        games = [game(week, a, a + 1, rng.choice(["80.5", "91.25"]), rng.choice(["80.5", "91.25"]), rng.choice([None, "", a])) for a in (1, 3, 5, 7)]
        at, file = n // 2, f"f{rng.random()}"
        rows.append((file, "league_matchup", str(1 + n // 5), {"matchups": games}, at))
        results += [(at, file, i, {**g, "week": g.get("week") or str(1 + n // 5)}) for i, g in enumerate(games)]
    rows += [("g", "league_matchup", "1", '{"matchups":[{', 3), ("h", "league_matchup", "0", {"matchups": [game(None, 1, 2, "999", "1")]}, 3)]
    rows += [(f"{f}again", e, w, p, 9) for f, e, w, p, n in rows[-4:-2]]
    history = standings_history(landed(spark, rng.sample(rows, len(rows)))).cache()
    repeated = [(9, f"{f}again", i, {**g, "week": g.get("week") or w}) for f, e, w, p, n in rows[12:14] for i, g in enumerate(p["matchups"])]
    for n in range(-1, 11):
        want = standings([r for r in results + repeated if r[0] <= n])
        got = {(r.league_key, r.week, r.team_key): (r.points_for, r.running_total_wins, r.running_points_for, r.overall_rank) for r in as_of(history, F.lit(load(n)).cast("timestamp_ntz")).collect()}
        assert got == want, n


def test_a_score_that_comes_back_holds_again(spark):
    rows = [(f"f{n}", "league_matchup", "1", {"matchups": [game(None, 1, 2, p, "70")]}, n) for n, p in enumerate(["80", "60", "60", "80"])]
    periods = {(str(r.points_for), r.valid_from, r.valid_to) for r in standings_history(landed(spark, rows)).collect() if r.team_key.endswith("1")}
    assert periods == {("80.00", load(0), load(1)), ("60.00", load(1), load(3)), ("80.00", load(3), None)}


def test_periods_of_null_values(spark):
    df = spark.createDataFrame([("a", None, 1), ("a", None, 2), ("a", "x", 3), ("b", None, 5)], "k string, v string, at int")
    assert {tuple(r) for r in validity(df, ["k"], ["v"], "at").collect()} == {("a", None, 1, 3), ("a", "x", 3, None), ("b", None, 5, None)}


def test_days_in_overlapping_and_missing_periods(spark):
    day = lambda n: dt.date(2021, 9, n)
    periods = spark.createDataFrame([("g", 2, day(5), day(9)), ("g", 1, day(1), day(5)), ("g", 3, day(20), day(12)), ("h", 7, day(1), day(30)), ("g", 4, None, day(30))], "k string, week int, a date, b date")
    rows = spark.createDataFrame([("g", day(n)) for n in (1, 5, 5, 6, 10)] + [("g", None), (None, day(1))], "k string, day date")
    got = sorted(((r.k or "", str(r.day), r.week) for r in join_period(rows, periods, ["k"], "day", "a", "b", "week").collect()), key=str)
    assert got == sorted([("g", "2021-09-01", 1), ("g", "2021-09-05", 1), ("g", "2021-09-05", 1), ("g", "2021-09-06", 2), ("g", "2021-09-10", None), ("g", "None", None), ("", "2021-09-01", None)], key=str)


def transaction(n, day, bid, *moves, status="successful"):
    at = int(dt.datetime(2021, 9, day, 23, tzinfo=dt.timezone.utc).timestamp())
    row = {"transaction_key": f"1.l.1.tr.{n}", "league_key": "1.l.1", "timestamp": str(at), "status": status, "faab_bid": bid}
    for i, (kind, player) in enumerate(moves, 1):
        row |= {f"player_type_{i}": kind, f"player_key_{i}": player}
    return row


def test_market_by_announced_weeks(spark):
    week = lambda n, a, b: {"game_key": "1", "game_week": str(n), "game_week_start": f"2021-09-{a:02}", "game_week_end": f"2021-09-{b:02}"}
    rows = [
        ("a", "game", "0", {"game_weeks": [week(1, 1, 7), week(2, 8, 14)]}, 1),
        ("b", "game", "0", {"game_weeks": [week(1, 1, 9), week(2, 12, 18)]}, 2),  # week 1 made longer, week 2 put off
        ("c", "league_transaction", "1", {"transactions": [transaction(1, 8, "3", ("add", "p"), ("drop", "q"), status="pending")]}, 1),
        ("d", "league_transaction", "1", {"transactions": [transaction(1, 8, "4", ("add", "p"), ("drop", "q")), transaction(2, 9, "", ("add", "p"))]}, 2),
        ("e", "league_transaction", "1", {"transactions": [transaction(3, 9, "9", ("add", "p"), ("add", "p")), transaction(4, 10, None, ("drop", "p"))]}, 3),
        ("f", "league_transaction", "1", {"transactions": [transaction(5, 13, "1", ("trade", "p"), ("trade", "q")), transaction(6, 13, "2", ("add", "q"), status="vetoed")]}, 3),
    ]
    got = {(r.game_key, r.week, r.player_key): (r.adds, r.drops, r.median_bid) for r in player_market(landed(spark, rows)).collect()}
    assert got == {("1", 1, "p"): (3, 0, statistics.median([4, 9])), ("1", 1, "q"): (0, 1, None), ("1", None, "p"): (0, 1, None)}
