"""Standings as they stood at any time, rebuilt from landed responses.

Scores are polled again and again and corrected later, sometimes back to what they were.  Every game therefore has periods in which
one result held.  Whenever a result of a league changes, its standings are ranked anew over the games as of that time, and each
team-week keeps the periods in which its line stayed the same.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions import league_of
from leaguelens.operators.periods import validity
from leaguelens.plans.standings import MATCHUP_KEY, game_sides, rank_weeks
from leaguelens.sources.landed import landed_rows
from leaguelens.tables import TS

RESULT = ["team_1_points", "team_2_points", "winner_team_key"]
LINE = ["points_for", "running_total_wins", "running_points_for", "overall_rank"]


def game_periods(landed: DataFrame) -> DataFrame:
    """The periods in which each game of a numbered week had one result."""
    rows = landed_rows(landed, "matchups", [*MATCHUP_KEY, *RESULT]).withColumn("week", F.col("week").try_cast("int")).where("week > 0")
    # one row for each game and load time, whatever the order in which files arrived
    results = rows.groupBy(*MATCHUP_KEY, TS).agg(F.max_by(F.struct(*RESULT), "place").alias("result"))
    return validity(results.select(*MATCHUP_KEY, "result.*", TS), MATCHUP_KEY, RESULT, TS)


def standings_history(landed: DataFrame) -> DataFrame:
    """Per league, week and team, the periods in which its line of the standings stayed equal, from rows of ``landed.write_rows``.

    ``operators.periods.as_of`` picks the standings of one time.  A league's games are repeated for each time at which one of its results changed,
    which the season's length bounds; ranking is spread by league and time, so a league that is polled often doesn't meet in one task.
    """
    games = game_periods(landed).withColumn("league", league_of("team_1_key"))
    times = games.groupBy("league").agg(F.array_sort(F.collect_set("valid_from")).alias("times"))
    held = lambda at: (at >= F.col("valid_from")) & (F.col("valid_to").isNull() | (at < F.col("valid_to")))
    each = games.join(times, "league").select(*MATCHUP_KEY, *RESULT, F.explode(F.filter("times", held)).alias("at"))
    lines = rank_weeks(game_sides(each, "at"), "at")
    return validity(lines, ["league_key", "week", "team_key"], LINE, "at")
