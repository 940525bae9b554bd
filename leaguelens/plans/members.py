"""User and player documents.

Each document is built from one latest row per key; per-league arrays
gather at most one entry per team, so no group grows with the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions import league_of, split_list, team_number, to_int, to_long
from leaguelens.operators import latest_per_key, latest_rows
from leaguelens.tables import Tables

USER_FIELDS = ["team_key", "user_id", "username", "metadata", "is_owner", "is_bot", "display_name", "avatar"]


def league_user(t: Tables) -> DataFrame:
    """One user document per team from its first manager (latest team row over all weeks)."""
    tm = latest_rows(t.teams, ["team_key"], ["manager_1_id", "manager_1_name", "name", "team_logo_url"])
    return tm.select(
        "team_key",
        F.col("manager_1_id").alias("user_id"),
        F.col("manager_1_name").alias("username"),
        F.lit(None).cast("string").alias("metadata"),
        F.lit(True).alias("is_owner"),
        F.lit(False).alias("is_bot"),
        F.col("name").alias("display_name"),
        F.col("team_logo_url").alias("avatar"),
    )


def league_users(t: Tables, users: DataFrame | None = None) -> DataFrame:
    """Per league, the array of its user documents ordered by team number."""
    u = users if users is not None else league_user(t)
    entry = F.struct(team_number("team_key").alias("_n"), F.struct(*USER_FIELDS).alias("_doc"))
    return (
        u.groupBy(league_of("team_key").alias("league_id"))
        .agg(F.sort_array(F.collect_list(entry)).alias("_e"))
        .select("league_id", F.transform("_e", lambda e: e["_doc"]).alias("league_users"))
    )


def player_data(t: Tables) -> DataFrame:
    """Latest player profile per player over all leagues and weeks, with a positions array."""
    own = latest_per_key(
        t.player_pct_owned,
        ["player_key"],
        tiebreak=[F.col("league_key").asc_nulls_first(), F.col("week").asc_nulls_first()],
    )
    return own.select(
        F.col("player_key").alias("player_id"),
        F.col("editorial_team_full_name").alias("team"),
        "full_name",
        "first_name",
        "last_name",
        F.col("primary_position").alias("position"),
        to_int("uniform_number").alias("number"),
        F.col("injury_note").alias("injury_notes"),
        F.col("first_ascii_name").alias("search_first_name"),
        F.col("last_ascii_name").alias("search_last_name"),
        split_list("eligible_positions", ",").alias("fantasy_positions"),
        to_long("player_notes_last_timestamp").alias("news_updated"),
        F.col("player_id").alias("yahoo_id"),
        F.lit("nfl").alias("sport"),
        F.lit(True).alias("active"),
        F.struct(F.lit(None).cast("string").alias("rookie_year")).alias("metadata"),
    )


# Fields of the player document served inside the one-element array.
PLAYER_DOC = ["player_id", "team", "full_name", "position", "number", "fantasy_positions", "news_updated", "sport", "active"]


def players_documents(t: Tables, data: DataFrame | None = None) -> DataFrame:
    """Per player, the player document wrapped in a one-element array (no aggregation)."""
    d = data if data is not None else player_data(t)
    return d.select("player_id", F.array(F.struct(*PLAYER_DOC)).alias("player_data"))
