"""Playoff brackets of the newest season.

Round one seeds a ten-team league by overall rank after its last regular
week; round two derives five placement games from round one's results.
All lookups are per-league joins and small per-league groups (six games),
never scalar subqueries, so any number of leagues plan the same way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import team_number
from leaguelens.operators.collect import sorted_entries
from leaguelens.rules import ROUND_ONE_SEEDS, ROUND_TWO_GAMES
from leaguelens.tables import Tables

BRACKET_OF_PLAYOFF = {pid: bracket for pid, _, _, bracket in ROUND_ONE_SEEDS}
SEEDED_LEAGUE_SIZE = 10


def _seed_lookup(index: int):
    """Literal map seed -> playoff id (index 1) or seed -> side 1/2 (index 2)."""
    pairs = []
    for pid, better, other, _ in ROUND_ONE_SEEDS:
        pairs += [(better, pid if index == 1 else 1)]
        if other is not None:
            pairs += [(other, pid if index == 1 else 2)]
    return F.create_map(*[F.lit(v) for kv in pairs for v in kv])


def round_one_pairings(t: Tables, standings: DataFrame, leagues: DataFrame) -> DataFrame:
    """First-round games of ten-team leagues as (league_key, week, playoff_id, team and points per side).

    ``leagues`` holds the newest season's leagues with ``num_teams`` and
    ``playoff_start_week``.  Seeds are overall ranks in the week before the
    playoffs, ties broken by team number; each team's points are its own
    points in the playoff week, whoever the provider paired it with.
    """
    lg = leagues.where(F.col("num_teams") == SEEDED_LEAGUE_SIZE).select("league_key", "playoff_start_week")
    wr = standings.join(lg, "league_key")
    last_regular = wr.where(F.col("week") == F.col("playoff_start_week") - 1)
    seed_w = Window.partitionBy("league_key").orderBy("overall_rank", team_number("team_key"), "team_key")
    seeds = last_regular.select(
        "league_key", "playoff_start_week", "team_key", F.row_number().over(seed_w).alias("seed")
    ).select(
        "league_key",
        F.col("playoff_start_week").alias("week"),
        "team_key",
        F.element_at(_seed_lookup(1), F.col("seed")).alias("playoff_id"),
        F.element_at(_seed_lookup(2), F.col("seed")).alias("side"),
    ).where(F.col("playoff_id").isNotNull())
    points = wr.where(F.col("week") == F.col("playoff_start_week")).select(
        "league_key", "team_key", F.col("points_for").alias("points")
    )
    sides = seeds.join(points, ["league_key", "team_key"], "left")
    return (
        sides.groupBy("league_key", "week", "playoff_id")
        .agg(
            F.max(F.when(F.col("side") == 1, F.col("team_key"))).alias("team_1_key"),
            F.max(F.when(F.col("side") == 2, F.col("team_key"))).alias("team_2_key"),
            F.max(F.when(F.col("side") == 1, F.col("points"))).alias("team_1_points"),
            F.max(F.when(F.col("side") == 2, F.col("points"))).alias("team_2_points"),
        )
        .where(F.col("team_1_key").isNotNull())
    )


def postseason_round_one(t: Tables, schedule: DataFrame | None = None) -> DataFrame:
    """Six first-round games per ten-team league of the newest season with winner and loser.

    The winner is the higher scorer and the loser the lower; a tie, a bye
    or a missing score leaves both NULL.
    """
    from leaguelens.plans.lineups import season_schedule

    s = schedule if schedule is not None else season_schedule(t)
    g = s.where(F.col("playoff_id").isNotNull())
    t1, t2 = team_number("team_1_key"), team_number("team_2_key")
    p1, p2 = F.col("team_1_points"), F.col("team_2_points")
    decided = p1.isNotNull() & p2.isNotNull() & (p1 != p2) & t2.isNotNull()
    bracket = F.element_at(F.create_map(*[F.lit(v) for kv in BRACKET_OF_PLAYOFF.items() for v in kv]), F.col("playoff_id"))
    return g.select(
        "league_key",
        F.col("playoff_id").cast("int").alias("playoff_id"),
        bracket.alias("bracket_type"),
        t1.alias("t1"),
        t2.alias("t2"),
        F.when(decided, F.when(p1 > p2, t1).otherwise(t2)).alias("w"),
        F.when(decided, F.when(p1 > p2, t2).otherwise(t1)).alias("l"),
        F.lit(1).alias("r"),
        F.col("matchup_id").cast("int").alias("m"),
    )


def postseason_round_two(t: Tables, round_one: DataFrame | None = None) -> DataFrame:
    """Five placement games per league after round one, and the round-one game feeding each side."""
    r1 = round_one if round_one is not None else postseason_round_one(t)
    per_league = r1.groupBy("league_key").agg(
        F.max("m").alias("_last"),
        F.map_from_entries(F.collect_list(F.struct("playoff_id", F.struct("t1", "w", "l", "m")))).alias("_g"),
    )
    template = F.array(
        *[
            F.struct(
                F.lit(off).alias("_off"),
                F.lit(bracket).alias("bracket_type"),
                F.lit(f1[0]).alias("_f1"),
                F.lit(f1[1]).alias("_k1"),
                F.lit(f2[0]).alias("_f2"),
                F.lit(f2[1]).alias("_k2"),
                F.lit(place).alias("p"),
            )
            for off, bracket, f1, f2, place in ROUND_TWO_GAMES
        ]
    )
    games = per_league.select("league_key", "_last", "_g", F.inline(template))

    def team(feeder: str, kind: str):
        g = F.element_at(F.col("_g"), F.col(feeder))
        return F.when(F.col(kind) == "w", g["w"]).when(F.col(kind) == "l", g["l"]).otherwise(g["t1"])

    def source(feeder: str, kind: str):
        return F.create_map(F.col(kind), F.element_at(F.col("_g"), F.col(feeder))["m"])

    return games.select(
        "league_key",
        (F.col("_last") + F.col("_off")).cast("int").alias("m"),
        "bracket_type",
        team("_f1", "_k1").alias("t1"),
        source("_f1", "_k1").alias("t1_from"),
        team("_f2", "_k2").alias("t2"),
        source("_f2", "_k2").alias("t2_from"),
        F.lit(None).cast("int").alias("w"),
        F.lit(None).cast("int").alias("l"),
        F.lit(2).alias("r"),
        F.col("p").cast("int").alias("p"),
    )


BRACKET_GAME = ["t1", "t2", "w", "l", "r", "m", "t1_from", "t2_from", "p"]


def bracket_games(t: Tables, round_one: DataFrame | None = None, round_two: DataFrame | None = None) -> DataFrame:
    """Both rounds as one frame; round-one games have NULL ``t1_from``, ``t2_from`` and ``p``."""
    r1 = round_one if round_one is not None else postseason_round_one(t)
    r2 = round_two if round_two is not None else postseason_round_two(t, r1)
    no_source = F.lit(None).cast("map<string,int>")
    first = r1.select(
        "league_key", "bracket_type", "t1", "t2", "w", "l", "r", "m",
        no_source.alias("t1_from"), no_source.alias("t2_from"), F.lit(None).cast("int").alias("p"),
    )
    return first.unionByName(r2.select(*first.columns))


def _bracket(t: Tables, bracket_type: str, games: DataFrame | None) -> DataFrame:
    g = games if games is not None else bracket_games(t)
    return (
        g.where(F.col("bracket_type") == bracket_type)
        .groupBy(F.col("league_key").alias("league_id"))
        .agg(sorted_entries([F.col("m")], F.struct(*BRACKET_GAME)).alias("bracket"))
    )


def winners_bracket(t: Tables, games: DataFrame | None = None) -> DataFrame:
    """Per league, the winners-bracket games of both rounds ordered by matchup id."""
    return _bracket(t, "winners", games)


def losers_bracket(t: Tables, games: DataFrame | None = None) -> DataFrame:
    """Per league, the losers-bracket games of both rounds ordered by matchup id."""
    return _bracket(t, "losers", games)


def assign_bracket_ids(t: Tables, games: DataFrame | None = None) -> DataFrame:
    """Stable integer ids for bracket games, ordered by league then matchup id."""
    from leaguelens.operators.identity import assign_identity

    g = games if games is not None else bracket_games(t)
    return assign_identity(g.select("league_key", "m"), "bracket_id", ["league_key"], ["m"]).select(
        "league_key", "m", "bracket_id"
    )
