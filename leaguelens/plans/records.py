"""All-time records of each league over its linked seasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions import to_decimal, to_int
from leaguelens.operators import latest_rows, run_lengths
from leaguelens.operators.reshape import mirror_sides
from leaguelens.plans.leagues import league_season_chain
from leaguelens.plans.standings import MATCHUP_KEY
from leaguelens.tables import Tables

_HOLDER = ["chain_root", "league_key", "team_key", "opponent_key", "week"]


def finished_games(t: Tables) -> DataFrame:
    """Each finished game with both scores, once from each side."""
    games = latest_rows(t.matchups, MATCHUP_KEY, ["league_key", "status", "team_1_points", "team_2_points"])
    p1, p2 = to_decimal("team_1_points"), to_decimal("team_2_points")
    return mirror_sides(
        games.where("status = 'postevent'").where(p1.isNotNull() & p2.isNotNull()),
        [F.col("league_key"), to_int("week").alias("week")],
        {
            "team_key": (F.col("team_1_key"), F.col("team_2_key")),
            "opponent_key": (F.col("team_2_key"), F.col("team_1_key")),
            "points": (p1, p2),
            "against": (p2, p1),
        },
    )


def record_book(t: Tables) -> DataFrame:
    """Best and worst scores, widest and closest wins, best losing score and longest winning run of each season chain.

    One row per record and holder; tied holders are all listed.  A win needs strictly more points.  The best
    value of a record is a partial aggregate joined back to the candidates, so a chain's
    games are never sorted in one task.
    """
    sides = finished_games(t).join(league_season_chain(t).select("league_key", "chain_root"), "league_key")
    margin, won, lost = F.col("points") - F.col("against"), F.col("points") > F.col("against"), F.col("points") < F.col("against")
    entry = lambda record, value, sign: F.struct(
        F.lit(record).alias("record"), value.cast("decimal(8,2)").alias("value"), (value * sign).cast("decimal(10,2)").alias("merit")
    )
    entries = F.array(
        entry("highest_score", F.col("points"), 1),
        entry("lowest_score", F.col("points"), -1),
        entry("widest_win", F.when(won, margin), 1),
        entry("closest_win", F.when(won, margin), -1),
        entry("highest_losing_score", F.when(lost, F.col("points")), 1),
    )
    runs = run_lengths(sides.withColumn("won", won), ["team_key"], "week", "won").where("won")
    runs = runs.withColumn("opponent_key", F.lit(None).cast("string"))
    candidates = (
        sides.select(*_HOLDER, F.inline(entries))
        .unionByName(runs.select(*_HOLDER, F.inline(F.array(entry("longest_win_run", F.col("run_length"), 1)))))
        .where("merit IS NOT NULL")
    )
    best = candidates.groupBy("chain_root", "record").agg(F.max("merit").alias("merit"))
    return candidates.join(best, ["chain_root", "record", "merit"], "left_semi").select(
        "chain_root", "record", "league_key", "team_key", "opponent_key", "week", "value"
    )
