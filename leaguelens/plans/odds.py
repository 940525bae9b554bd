"""Playoff odds: simulated rest of the regular season, from every week's standings."""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions import to_int
from leaguelens.plans.leagues import latest_settings
from leaguelens.plans.standings import team_games, weekly_rankings
from leaguelens.rules import DEFAULT_RULES, LeagueRules
from leaguelens.tables import Tables

# The standard error of a chance is at most 0.5 / sqrt(TRIALS), here 0.008.
TRIALS = 4_000


def _chances(games: pd.DataFrame, week: int, places: int, top_n: int, trials: int) -> np.ndarray:
    """Each team's chance to finish among the first ``places``, from the standings after ``week``.

    ``games`` has one row per team and game of the regular season; ``team`` and ``opponent`` number the teams in the order that breaks ties.
    """
    n = int(games["team"].max()) + 1
    past, rest = games[games["week"] <= week], games[games["week"] > week]
    now = past.sort_values("week").groupby("team").last().reindex(range(n))
    wins = np.tile(now["running_total_wins"].fillna(0).to_numpy(float), (trials if len(rest) else 1, 1))
    # a total without any score ranks first, as in the standings
    points = now["running_points_for"].fillna(0.0 if len(rest) else np.inf).to_numpy(float) + np.zeros_like(wins)
    rng = np.random.default_rng([zlib.crc32(games["league_key"].iloc[0].encode()), week])
    scores = [np.zeros(1)] * n
    for team, own in past.dropna(subset="points_for").groupby("team")["points_for"]:
        scores[team] = own.to_numpy()
    for _, sides in rest.groupby("week"):
        team, opponent = sides["team"].to_numpy(), sides["opponent"].to_numpy()
        drawn = np.column_stack([rng.choice(scores[t], trials) for t in team])
        side = {pair: i for i, pair in enumerate(zip(team, opponent))}
        # a side whose opponent has no row of its own can't win
        against = drawn[:, [side.get((o, t), i) for i, (t, o) in enumerate(zip(team, opponent))]]
        bar = np.sort(drawn, axis=1)[:, -min(top_n, len(team)), None]
        np.add.at(wins.T, team, ((drawn > against).astype(int) + (drawn >= bar)).T)
        np.add.at(points.T, team, drawn.T)
    order = np.lexsort((np.tile(np.arange(n), (len(wins), 1)), -np.round(points, 2), -wins), axis=1)
    return np.bincount(order[:, :places].ravel(), minlength=n) / len(wins)


def playoff_odds(t: Tables, rules: LeagueRules = DEFAULT_RULES, trials: int = TRIALS) -> DataFrame:
    """Each team's chance to reach the playoffs after every regular-season week.

    The games left are played as paired, with scores drawn from what each team has scored so far; wins, top results and
    ranks follow the weekly standings, and equal ranks go to the smaller team number.  After the last regular week the
    chance is 0 or 1.  A league's season is one small group, so leagues spread over all tasks.
    """
    limits = latest_settings(t, ["playoff_start_week", "num_playoff_teams"]).select(
        F.col("league_key"), to_int("playoff_start_week").alias("playoff_week"), to_int("num_playoff_teams").alias("places")
    )
    ranked = weekly_rankings(t, rules).select(
        "league_key", "week", "team_key", F.col("points_for").cast("double"), F.col("running_points_for").cast("double"), "running_total_wins", "overall_rank"
    )
    pairs = team_games(t).select("league_key", "week", "team_key", "opponent_key")
    season = ranked.join(pairs, ["league_key", "week", "team_key"]).join(limits.dropna(), "league_key").where("week < playoff_week")
    top_n = rules.top_n

    def simulate(games: pd.DataFrame) -> pd.DataFrame:
        number = lambda key: (int(key.rsplit(".", 1)[-1]) if key.rsplit(".", 1)[-1].isdigit() else 0, key)
        teams = {key: i for i, key in enumerate(sorted(set(games["team_key"]), key=number))}
        games = games.assign(team=games["team_key"].map(teams), opponent=games["opponent_key"].map(teams))
        places = int(games["places"].iloc[0])
        parts = []
        for week, rows in games.groupby("week"):
            chances = _chances(games, int(week), places, top_n, trials)
            parts.append(rows.assign(playoff_odds=chances[rows["team"]]))
        return pd.concat(parts)[["league_key", "week", "team_key", "running_total_wins", "overall_rank", "playoff_odds"]]

    schema = "league_key string, week int, team_key string, running_total_wins bigint, overall_rank int, playoff_odds double"
    return season.groupBy("league_key").applyInPandas(simulate, schema)
