"""The player market: who is added and dropped over all leagues, by the provider's own game weeks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions import epoch_to_date, parse_key_part
from leaguelens.operators.periods import join_period
from leaguelens.sources.landed import landed_rows, newest_landed


def game_weeks(landed: DataFrame) -> DataFrame:
    """Each game's weeks as last announced: ``game_key``, ``week`` and its first and last day."""
    weeks = newest_landed(landed_rows(landed, "game_weeks", ["game_key", "game_week", "game_week_start", "game_week_end"]), ["game_key", "game_week"])
    day = lambda c: F.col(c).try_cast("date")
    return weeks.select("game_key", F.col("game_week").try_cast("int").alias("week"), day("game_week_start").alias("first_day"), day("game_week_end").alias("last_day"))


def player_market(landed: DataFrame) -> DataFrame:
    """Per game, week and player: transactions that added or dropped the player, and the median winning bid of the adds.

    ``landed`` are rows of ``sources.landed.write_rows``.  Only transactions whose newest status is successful count, and trades
    don't.  A week is the one that the provider last announced for the transaction's UTC date, NULL if that lies in none: weeks may have
    been made longer or put off.
    """
    slots = [(f"player_key_{i}", f"player_type_{i}") for i in range(1, 11)]
    rows = landed_rows(landed, "transactions", ["transaction_key", "league_key", "timestamp", "status", "faab_bid", *[c for slot in slots for c in slot]])
    # one array instead of twenty columns keeps the plan small
    moves = F.array(*[F.struct(F.col(key).alias("player_key"), F.col(kind).alias("move")) for key, kind in slots])
    newest = newest_landed(rows.withColumn("moves", moves).drop(*[c for slot in slots for c in slot]), ["transaction_key"])
    dated = newest.where("status = 'successful'").select(
        "transaction_key", parse_key_part("league_key", 1).alias("game_key"), epoch_to_date("timestamp").alias("day"), F.col("faab_bid").try_cast("double").alias("bid"), "moves"
    )
    timed = join_period(dated, game_weeks(landed), ["game_key"], "day", "first_day", "last_day", "week")
    moved = timed.select("transaction_key", "game_key", "week", "bid", F.inline("moves")).where("player_key IS NOT NULL AND move IN ('add', 'drop')")
    added = F.col("move") == "add"
    # a player in two slots of a transaction counts once
    return moved.distinct().groupBy("game_key", "week", "player_key").agg(
        F.count(F.when(added, 1)).alias("adds"), F.count(F.when(~added, 1)).alias("drops"), F.median(F.when(added, F.col("bid"))).alias("median_bid")
    )
