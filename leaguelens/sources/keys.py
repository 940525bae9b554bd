"""Key tables that plan player and team requests.

Player detail requests take up to 25 player keys each.  These tables list
the distinct player keys of every league, group them into request
batches and enumerate every league's team keys, all as distributed
DataFrames instead of driver-side loops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import to_int
from leaguelens.operators import latest_per_key

REQUEST_BATCH = 25


def league_of_team(team_key: str = "team_key"):
    """League key of a team key: the part before '.t.'."""
    return F.regexp_extract(F.col(team_key), r"^(.*)\.t\.[^.]*$", 1)


def distinct_player_keys(rosters: DataFrame) -> DataFrame:
    """Distinct non-blank (league_key, player_key) over all roster rows."""
    return (
        rosters.where(F.col("player_key").isNotNull() & (F.col("player_key") != ""))
        .select(league_of_team().alias("league_key"), "player_key")
        .distinct()
    )


def batch_keys(keys: DataFrame, size: int = REQUEST_BATCH) -> DataFrame:
    """Each league's player keys in request batches of ``size``, sorted as text.

    Keys are numbered within their league by one window partitioned on
    the league, so every league is numbered in parallel; a batch holds at
    most ``size`` keys, so no gathered array grows with the data.
    """
    w = Window.partitionBy("league_key").orderBy(F.col("player_key").asc())
    numbered = keys.withColumn("_n", F.row_number().over(w))
    batched = numbered.withColumn("batch_no", F.floor((F.col("_n") - 1) / size).cast("int"))
    return batched.groupBy("league_key", "batch_no").agg(
        F.transform(F.sort_array(F.collect_list(F.struct("_n", "player_key"))), lambda e: e["player_key"]).alias(
            "player_keys"
        ),
        F.min_by("player_key", "_n").alias("first_key"),
        F.max_by("player_key", "_n").alias("last_key"),
        F.count(F.lit(1)).cast("int").alias("size"),
    )


def team_keys(leagues: DataFrame) -> DataFrame:
    """One key per team number 1..num_teams of every league (latest league row)."""
    lg = latest_per_key(leagues, ["league_key"], tiebreak=[F.col(c).cast("string").desc_nulls_last() for c in leagues.columns if c not in ("league_key", "inserted_timestamp")])
    n = to_int("num_teams")
    return (
        lg.where(n > 0)
        .select("league_key", F.explode(F.sequence(F.lit(1), n)).alias("team_number"))
        .select(
            "league_key",
            F.col("team_number").cast("int").alias("team_number"),
            F.concat(F.col("league_key"), F.lit(".t."), F.col("team_number").cast("string")).alias("team_key"),
        )
    )
