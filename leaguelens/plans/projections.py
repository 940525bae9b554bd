"""How close the provider's weekly projections came to the points that players scored."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import blank_null, parse_key_part, to_int
from leaguelens.plans.leagues import latest_leagues
from leaguelens.plans.scoring import player_week_points
from leaguelens.tables import TS, Tables

_PROJECTIONS = "array<struct<player_id:string,season:string,week:string,stats:struct<pts_half_ppr:double>>>"
_DIRECTORY = "map<string,struct<yahoo_id:string>>"


def _latest_records(records: DataFrame, keys: list[str]) -> DataFrame:
    """The record of each key from the newest file; ties go to the greatest file name, then to the greatest value."""
    newest = Window.partitionBy(*keys).orderBy(F.col(TS).desc(), F.col("response_file").desc(), F.col("value").desc_nulls_last())
    return records.withColumn("_nth", F.row_number().over(newest)).where("_nth = 1").select(*keys, "value")


def _records(feed: DataFrame, kind: str, schema: str) -> DataFrame:
    parsed: Column = F.from_json("payload", schema)
    return feed.where(F.col("feed") == kind).select("response_file", TS, parsed.alias("records"))


def weekly_projections(feed: DataFrame) -> DataFrame:
    """Latest projected points per ``season``, ``week`` and ``player_id``, as the records themselves say."""
    rows = _records(feed, "projections", _PROJECTIONS).select("response_file", TS, F.inline("records"))
    values = rows.select(
        "response_file", TS, to_int("season").alias("season"), to_int("week").alias("week"), "player_id", F.col("stats.pts_half_ppr").alias("value")
    )
    return _latest_records(values, ["season", "week", "player_id"]).withColumnRenamed("value", "projected")


def player_numbers(feed: DataFrame) -> DataFrame:
    """``number`` (as in the player keys of the leagues) to the feed's ``player_id``; of several ids the smallest."""
    rows = _records(feed, "directory", _DIRECTORY).select("response_file", TS, F.explode("records").alias("player_id", "entry"))
    latest = _latest_records(rows.select("response_file", TS, "player_id", F.col("entry.yahoo_id").alias("value")), ["player_id"])
    return latest.where(blank_null("value").isNotNull()).groupBy(F.col("value").alias("number")).agg(F.min("player_id").alias("player_id"))


def projection_accuracy(t: Tables, feed: DataFrame) -> DataFrame:
    """Per league and player, mean projected and scored points and their mean distance.

    ``feed`` holds landed feed files; broken ones are skipped.  Only weeks with both values count, and weeks are
    matched within the league's own season.
    """
    seasons = latest_leagues(t, ["season"]).select("league_key", to_int("season").alias("season"))
    known = player_numbers(feed).join(weekly_projections(feed).dropna(subset="projected"), "player_id").drop("player_id")
    actual = player_week_points(t).dropna(subset="fantasy_points").join(seasons, "league_key")
    key = F.concat(parse_key_part("league_key", 1), F.lit(".p."), F.col("number"))
    both = actual.withColumn("number", parse_key_part("player_key", 3)).join(known, ["season", "week", "number"]).where(F.col("player_key") == key)
    scored = F.col("fantasy_points").cast("double")
    return both.groupBy("league_key", "player_key").agg(
        F.count(F.lit(1)).alias("weeks"),
        F.avg("projected").alias("mean_projected"),
        F.avg(scored).alias("mean_actual"),
        F.avg(F.abs(F.col("projected") - scored)).alias("mean_absolute_error"),
    )
