"""Players on no roster: what a league's waiver wire has to offer."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import league_of
from leaguelens.operators import latest_rows
from leaguelens.plans.members import player_data
from leaguelens.plans.scoring import player_week_points
from leaguelens.tables import TS, Tables

RECENT_WEEKS = 3


def current_rosters(t: Tables) -> DataFrame:
    """``league_key`` and ``player_key`` of every player on a team's roster at that roster's newest load."""
    newest = t.rosters.groupBy("team_key").agg(F.max(TS).alias(TS))
    rows = t.rosters.select("team_key", "player_key", TS).join(newest, ["team_key", TS], "left_semi")
    return rows.select(league_of("team_key").alias("league_key"), "player_key").distinct()


def free_agents(t: Tables) -> DataFrame:
    """Per league, the scored players on none of its current rosters, with season and recent points.

    ``recent_points`` covers the league's last ``RECENT_WEEKS`` weeks.  ``position_rank`` ranks a league's free players of
    one position by season points, highest first; ties share a rank.  Points are summed per player and week first,
    so a busy league brings few rows to its windows and the stats are read once.
    """
    points = player_week_points(t).select("league_key", "player_key", "week", "fantasy_points")
    # a league has few weeks of each player, however often its stats were polled
    last = F.max("week").over(Window.partitionBy("league_key"))
    recent = F.when(F.col("week") > F.col("last_week") - RECENT_WEEKS, F.col("fantasy_points"))
    season = (
        points.withColumn("last_week", last)
        .groupBy("league_key", "player_key")
        .agg(
            F.sum("fantasy_points").cast("decimal(18,2)").alias("season_points"),
            F.count("fantasy_points").alias("weeks_scored"),
            F.sum(recent).cast("decimal(18,2)").alias("recent_points"),
        )
    )
    names = latest_rows(t.players, ["league_key", "player_key"], ["full_name"]).drop(TS).hint("merge")
    positions = player_data(t).select(F.col("player_id").alias("player_key"), "position")
    rank = F.rank().over(Window.partitionBy("league_key", "position").orderBy(F.col("season_points").desc_nulls_last()))
    return (
        season.join(current_rosters(t), ["league_key", "player_key"], "left_anti")
        .join(names, ["league_key", "player_key"], "left")
        .join(positions, "player_key", "left")
        .select(
            "league_key",
            "player_key",
            "full_name",
            "position",
            "season_points",
            "weeks_scored",
            "recent_points",
            rank.alias("position_rank"),
        )
    )
