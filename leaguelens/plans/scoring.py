"""Scoring: weighted fantasy points per stat and per player-week, and scoring settings.

``player_stats`` is the largest table and one busy league can hold a large
share of it.  Its rows are spread by league and player over as many tasks
as they need, which also spreads a busy league; latest snapshots, weekly and
season points then need no other pass over them.  The per-game stat categories are broadcast behind a size check,
because their join key (game, stat) has few distinct values; the per-league
weights join on (league, stat), where adaptive skew handling splits a busy
league's partitions if the weights are too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import blank_null, parse_key_part, slugify, to_decimal, to_int
from leaguelens.operators import latest_rows, spread
from leaguelens.operators.joins import backfill, bounded_broadcast
from leaguelens.rules import SCORING_WEIGHTS
from leaguelens.tables import TS, Tables

STAT_KEY = ["league_key", "week", "player_key", "stat_id"]
PLAYER_KEY = ["league_key", "player_key"]


def stat_categories_by_game(t: Tables) -> DataFrame:
    """Latest category row per (game, stat_id); the game comes from game_key, else from league_key."""
    cats = t.stat_categories.withColumn(
        "game", F.coalesce(blank_null("game_key"), parse_key_part("league_key", 1))
    )
    return latest_rows(cats, ["game", "stat_id"], ["display_name"]).select("game", "stat_id", "display_name")


CATEGORY_FIELDS = ["name", "display_name", "abbr", "position_type", "sort_order", "stat_group", "enabled",
                   "is_enabled", "is_excluded_from_display", "is_only_display_stat"]


def scoring_categories(t: Tables) -> DataFrame:
    """Per game and stat, the latest category row, its abbreviation filled when blank.

    A category polled without an abbreviation takes the newest non-blank
    abbreviation of any category row with the same numeric stat id, from
    any game or league.  ``sort_order`` is typed; the other fields stay text.
    """
    cats = t.stat_categories.withColumn("game", F.coalesce(blank_null("game_key"), parse_key_part("league_key", 1)))
    latest = latest_rows(cats, ["game", "stat_id"], CATEGORY_FIELDS).select("game", "stat_id", *CATEGORY_FIELDS, TS)
    filled = backfill(latest, to_int("stat_id"), "abbr", donors=t.stat_categories.select("stat_id", "abbr", TS))
    return filled.select(
        F.col("game").alias("game_key"),
        "stat_id",
        *[to_int(c).alias(c) if c == "sort_order" else F.col(c) for c in CATEGORY_FIELDS],
    )


def latest_weights(t: Tables) -> DataFrame:
    """Latest weight text per (league_key, stat_id)."""
    return latest_rows(t.stat_modifiers, ["league_key", "stat_id"], ["value"]).select("league_key", "stat_id", "value")


def _weighted_stats(t: Tables) -> DataFrame:
    """Latest stat rows with their league weight: value, modifier and points per stat."""
    stats = latest_rows(spread(t.player_stats.select(*STAT_KEY, "stat_value", "total_points", TS), PLAYER_KEY), STAT_KEY, ["stat_value", "total_points"])
    # Weights have one row per (league, stat); a busy league concentrates
    # its stats on a few dozen join keys, so the weights are broadcast when
    # their row count allows it, else adaptive execution splits the skew.
    weights = bounded_broadcast(
        latest_weights(t).select(
            "league_key", "stat_id", F.coalesce(to_decimal("value", 8, 2), F.lit(0).cast("decimal(8,2)")).alias("w")
        )
    )
    value = to_decimal("stat_value", 8, 0)
    modifier = F.coalesce(F.col("w"), F.lit(0).cast("decimal(8,2)"))
    return stats.join(weights, ["league_key", "stat_id"], "left").select(
        "league_key",
        to_int("week").alias("week"),
        "player_key",
        "stat_id",
        value.alias("stat_value"),
        modifier.alias("stat_modifier"),
        (value * modifier).cast("decimal(8,2)").alias("fantasy_points"),
        to_decimal("total_points", 8, 2).alias("total_points"),
        TS,
    )


def _scored_stats(t: Tables) -> DataFrame:
    cats = bounded_broadcast(stat_categories_by_game(t))
    # the stats are dealt out by this key already, so only the names are shuffled
    names = latest_rows(t.players, PLAYER_KEY, ["full_name"]).select(*PLAYER_KEY, "full_name").hint("merge")
    return (
        _weighted_stats(t)
        .withColumn("game", parse_key_part("league_key", 1))
        .join(cats, ["game", "stat_id"], "left")
        .join(names, ["league_key", "player_key"], "left")
        .select(
            "league_key",
            "week",
            "player_key",
            "full_name",
            "stat_id",
            "display_name",
            "stat_value",
            "stat_modifier",
            "fantasy_points",
            "total_points",
            TS,
        )
    )


def player_stats_points(t: Tables) -> DataFrame:
    """Fantasy points per league, week, player and stat: stat value times the league's weight."""
    return _scored_stats(t).drop(TS)


def player_week_points(t: Tables) -> DataFrame:
    """Fantasy points per league, week and player: the exact sum of the weighted stats.

    ``provider_points`` is the provider's total from the player-week's newest
    row.  The aggregation is partial on the map side, so a busy league is
    combined before it is shuffled.
    """
    s = _weighted_stats(t)
    return s.groupBy("league_key", "week", "player_key").agg(
        F.sum("fantasy_points").cast("decimal(18,2)").alias("fantasy_points"),
        F.max_by("total_points", F.struct(TS, "total_points")).alias("provider_points"),
        F.count(F.lit(1)).alias("stat_count"),
    )


def player_season_points(t: Tables) -> DataFrame:
    """Per league and player, the season's fantasy points, best week and rank within the league.

    ``season_points`` sums the weekly fantasy points, ``weeks_scored``
    counts weeks with points, ``best_week`` is the highest scoring week
    (the earlier on a tie) and ``points_rank`` ranks the league's players
    by season points, highest first, ties sharing a rank.  The season sum
    is a partial aggregate on (league, player); the rank window holds one
    row per player of a league, however many stat rows the league has.
    """
    best = F.struct((-F.col("fantasy_points")).alias("p"), F.col("week").alias("w"))
    season = player_week_points(t).groupBy("league_key", "player_key").agg(
        F.sum("fantasy_points").cast("decimal(18,2)").alias("season_points"),
        F.count("fantasy_points").cast("int").alias("weeks_scored"),
        F.min_by(F.struct("week", "fantasy_points"), F.when(F.col("fantasy_points").isNotNull(), best)).alias("_best"),
    )
    rank = F.rank().over(Window.partitionBy("league_key").orderBy(F.col("season_points").desc_nulls_last()))
    return season.select(
        "league_key",
        "player_key",
        "season_points",
        "weeks_scored",
        F.col("_best.week").alias("best_week"),
        F.col("_best.fantasy_points").alias("best_points"),
        rank.cast("int").alias("points_rank"),
    )


def scoring_settings_long(t: Tables) -> DataFrame:
    """Per game, league and stat: the stat's slug and weight (0 for unweighted stats).

    A category that no league weights gives one row with a NULL league.
    All leagues of a game share its few (game, stat) keys, so the weights stay
    where they are and the small category table is broadcast to them.
    """
    none = F.lit(0).cast("decimal(4,2)")
    cats = stat_categories_by_game(t).select(
        F.col("game").alias("game_key"), "stat_id", slugify("display_name").alias("display_name")
    )
    game = parse_key_part("league_key", 1).alias("game_key")
    weights = latest_weights(t).select(
        game, "league_key", "stat_id", F.coalesce(to_decimal("value", 4, 2), none).alias("stat_modifier")
    )
    columns = ["game_key", "league_key", "stat_id", "display_name", "stat_modifier"]
    weighted = weights.join(bounded_broadcast(cats), ["game_key", "stat_id"]).select(*columns)
    unweighted = cats.join(t.stat_modifiers.select(game, "stat_id").distinct(), ["game_key", "stat_id"], "left_anti")
    return weighted.unionByName(
        unweighted.withColumn("league_key", F.lit(None).cast("string")).withColumn("stat_modifier", none).select(*columns)
    )


def scoring_settings_wide(t: Tables, long: DataFrame | None = None) -> DataFrame:
    """Per league, the 42 named scoring weights as one wide row.

    Weights are pivoted by slug over an explicit value list (one pass, no
    extra job to discover pivot values).  A slug the league's game knows but
    the league does not weight is 0; a slug the game does not know is NULL.
    Two stats sharing a slug resolve to the greater weight.
    """
    lg = long if long is not None else scoring_settings_long(t)
    slugs = sorted(set(SCORING_WEIGHTS.values()))
    weighted = (
        lg.where(F.col("league_key").isNotNull())
        .groupBy("game_key", "league_key")
        .pivot("display_name", slugs)
        .agg(F.max("stat_modifier"))
    )
    known = lg.groupBy("game_key").agg(F.collect_set("display_name").alias("_known"))
    zero = F.lit(0).cast("decimal(4,2)")
    cols = [
        F.coalesce(F.col(f"`{slug}`"), F.when(F.array_contains("_known", slug), zero)).alias(name)
        for name, slug in SCORING_WEIGHTS.items()
    ]
    return weighted.join(known, "game_key", "left").select("game_key", "league_key", *cols)
