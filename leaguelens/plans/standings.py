"""Standings: game results, weekly rankings, streaks and final tables.

Every league-scoped window is partitioned by ``league_key`` first, so after
one exchange on ``league_key`` the ranking and running-total windows need
no further shuffle.  A league holds at most teams x weeks rows here, so that
partitioning cannot be skewed by a busy league.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import blank_null, is_blank, league_of, to_decimal, to_int
from leaguelens.operators import latest_rows, rank_desc, run_lengths, running_concat, running_sum
from leaguelens.operators.reshape import mirror_sides
from leaguelens.rules import DEFAULT_RULES, LeagueRules
from leaguelens.tables import TS, Tables

MATCHUP_KEY = ["week", "team_1_key", "team_2_key"]


def latest_matchups(t: Tables) -> DataFrame:
    cols = ["league_key", "team_1_points", "team_2_points", "winner_team_key"]
    return latest_rows(t.matchups, MATCHUP_KEY, cols)


def team_names(t: Tables) -> DataFrame:
    """Latest name per (week, team_key)."""
    return latest_rows(t.teams, ["week", "team_key"], ["name"]).select(to_int("week").alias("week"), "team_key", "name")


def matchup_results(t: Tables) -> DataFrame:
    """One row per game: latest scores, both team names, the declared winner's name.

    The winner's name is that of the side that won.  Only a declared winner
    that is neither side is looked up; the other games carry keys that match
    no team and differ from game to game, so games without a winner don't
    meet in one task.
    """
    m = latest_matchups(t)
    names = team_names(t)
    m = m.withColumn("week", to_int("week"))
    n1 = names.select("week", F.col("team_key").alias("team_1_key"), F.col("name").alias("team_1_name"))
    n2 = names.select("week", F.col("team_key").alias("team_2_key"), F.col("name").alias("team_2_name"))
    nw = names.select("week", F.col("team_key").alias("_stray"), F.col("name").alias("_stray_name"))
    winner = F.col("winner_team_key")
    known = is_blank("winner_team_key") | winner.eqNullSafe(F.col("team_1_key")) | winner.eqNullSafe(F.col("team_2_key"))
    m = m.withColumn("_stray", F.when(known, F.concat_ws(" ", F.lit("none"), "team_1_key", "team_2_key")).otherwise(winner))
    return (
        m.join(n1, ["week", "team_1_key"], "left")
        .join(n2, ["week", "team_2_key"], "left")
        .join(nw, ["week", "_stray"], "left")
        .select(
            "league_key",
            "week",
            "team_1_key",
            "team_1_name",
            to_decimal("team_1_points").alias("team_1_points"),
            "team_2_key",
            "team_2_name",
            to_decimal("team_2_points").alias("team_2_points"),
            "winner_team_key",
            F.when(is_blank("winner_team_key"), F.lit(None))
            .when(winner == F.col("team_1_key"), F.col("team_1_name"))
            .when(winner == F.col("team_2_key"), F.col("team_2_name"))
            .otherwise(F.col("_stray_name"))
            .alias("winner_team_name"),
        )
    )


def game_sides(games: DataFrame, *keep: str) -> DataFrame:
    """Each game once from each side: team, opponent, points for and against, winner, and the columns ``keep``.

    Both sides come from one scan through ``inline`` of a two-element array.
    The winner is the declared winner when given, else the strictly higher
    scorer, else the opponent (a tie or unplayed game is a loss for both).
    """
    p1, p2 = to_decimal("team_1_points"), to_decimal("team_2_points")
    sides = mirror_sides(
        games,
        [*keep, to_int("week").alias("week"), F.col("winner_team_key").alias("declared")],
        {
            "team_key": (F.col("team_1_key"), F.col("team_2_key")),
            "opponent_key": (F.col("team_2_key"), F.col("team_1_key")),
            "points_for": (p1, p2),
            "points_against": (p2, p1),
        },
    )
    winner = F.coalesce(
        blank_null("declared"),
        F.when(F.col("points_for") > F.col("points_against"), F.col("team_key")).otherwise(F.col("opponent_key")),
    )
    return sides.select(
        *keep,
        league_of("team_key").alias("league_key"),
        "week",
        "team_key",
        "opponent_key",
        "points_for",
        "points_against",
        winner.alias("winner_team_key"),
    )


def team_games(t: Tables) -> DataFrame:
    """The latest state of each game, once from each side."""
    return game_sides(latest_matchups(t))


def rank_weeks(sides: DataFrame, *apart: str, rules: LeagueRules = DEFAULT_RULES) -> DataFrame:
    """``sides`` with weekly and running results and four ranks, for each value of the columns ``apart`` on its own."""
    lw = [*apart, "league_key", "week"]
    lt = [*apart, "league_key", "team_key"]
    df = (
        sides.repartition(*apart, "league_key")
        .withColumn("points_rank", rank_desc(lw, "points_for"))
        .withColumn(
            "week_wins",
            (F.col("winner_team_key") == F.col("team_key")).cast("int")
            + (F.col("points_rank") <= rules.top_n).cast("int"),
        )
        .withColumn("week_losses", F.lit(2) - F.col("week_wins"))
        .withColumn("running_points_for", running_sum(lt, "week", "points_for"))
        .withColumn("running_points_against", running_sum(lt, "week", "points_against"))
        .withColumn("running_total_wins", running_sum(lt, "week", "week_wins"))
        .withColumn("running_total_losses", running_sum(lt, "week", "week_losses"))
        .withColumn("wins_rank", rank_desc(lw, "running_total_wins"))
        .withColumn("total_pts_rank", rank_desc(lw, "running_points_for"))
    )
    overall = F.rank().over(Window.partitionBy(*lw).orderBy("wins_rank", "total_pts_rank"))
    types = {
        "running_points_for": "decimal(18,2)",
        "running_points_against": "decimal(18,2)",
        "points_rank": "int",
        "week_wins": "int",
        "week_losses": "int",
        "running_total_wins": "bigint",
        "running_total_losses": "bigint",
        "wins_rank": "int",
        "total_pts_rank": "int",
    }
    return df.withColumn("overall_rank", overall.cast("int")).withColumns({c: F.col(c).cast(t) for c, t in types.items()})


def weekly_rankings(t: Tables, rules: LeagueRules = DEFAULT_RULES) -> DataFrame:
    """Team-week standings with weekly and running results and four ranks."""
    named = team_games(t).join(team_names(t), ["week", "team_key"], "left")
    return rank_weeks(named, rules=rules).select(
        "league_key",
        "week",
        "team_key",
        "name",
        "points_for",
        "running_points_for",
        "points_against",
        "running_points_against",
        "winner_team_key",
        "points_rank",
        "week_wins",
        "week_losses",
        "running_total_wins",
        "running_total_losses",
        "wins_rank",
        "total_pts_rank",
        "overall_rank",
    )


def roster_streaks(t: Tables, standings: DataFrame | None = None) -> DataFrame:
    """Per team and week: the head-to-head record so far ('WWL') and the current streak ('2W')."""
    wr = standings if standings is not None else weekly_rankings(t)
    res = wr.select(
        "league_key",
        "team_key",
        "week",
        F.when(F.col("winner_team_key") == F.col("team_key"), "W").otherwise("L").alias("result"),
    )
    by = ["league_key", "team_key"]
    runs = run_lengths(res, by, "week", "result")
    return runs.select(
        "team_key",
        "week",
        running_concat(by, "week", "result").alias("record"),
        F.concat(F.col("run_length").cast("string"), F.col("result")).alias("streak"),
    )


def final_standings(t: Tables, standings: DataFrame | None = None) -> DataFrame:
    """Standings after each league's last regular-season week (the week before playoffs)."""
    wr = standings if standings is not None else weekly_rankings(t)
    s = latest_rows(t.settings, ["league_key"], ["playoff_start_week"]).select(
        "league_key", (to_int("playoff_start_week") - 1).alias("week")
    )
    return wr.join(s, ["league_key", "week"], "inner").select(
        "league_key",
        "team_key",
        "overall_rank",
        "running_total_wins",
        "running_total_losses",
        "running_points_for",
    )


def head_to_head(t: Tables) -> DataFrame:
    """Per league, each team's record against every opponent it actually played.

    One row per (team, opponent) that met, from the team's side: games,
    wins and losses (a tie or unplayed game is a loss for both, as in the
    standings), points for and against, and the last week they met.  Byes
    (a blank side) are left out.  Built from each game's two sides with a
    grouped aggregate, so only real games are paired.
    """
    g = team_games(t).where(~is_blank("team_key") & ~is_blank("opponent_key"))
    won = F.col("winner_team_key") == F.col("team_key")
    return g.groupBy("league_key", "team_key", "opponent_key").agg(
        F.count(F.lit(1)).cast("int").alias("games"),
        F.count(F.when(won, 1)).cast("int").alias("wins"),
        F.count(F.when(~won | won.isNull(), 1)).cast("int").alias("losses"),
        F.sum("points_for").cast("decimal(18,2)").alias("points_for"),
        F.sum("points_against").cast("decimal(18,2)").alias("points_against"),
        F.max("week").alias("last_week"),
    )


def all_play_record(t: Tables, standings: DataFrame | None = None) -> DataFrame:
    """Per team-week, the record the team would have against every other score of its league-week.

    ``all_play_wins`` counts the league-week's scores strictly below the
    team's, ``all_play_losses`` those strictly above and ``all_play_ties``
    the other equal ones; teams without a score take no part and get NULL.
    Running totals add the weeks so far, next to the running head-to-head
    wins, and ``all_play_pct`` is running wins over running comparisons
    (ties count half), the schedule-free strength behind luck reviews.

    The counts come from two ranks and a count over the league-week, so no
    team is paired with another; the weekly standings are already
    partitioned by league, so neither the league-week windows nor the
    team running windows shuffle again.
    """
    wr = standings if standings is not None else weekly_rankings(t)
    lw = Window.partitionBy("league_key", "week")
    scored = F.col("points_for").isNotNull()
    below = F.rank().over(lw.orderBy(F.col("points_for").asc_nulls_last())) - 1
    above = F.rank().over(lw.orderBy(F.col("points_for").desc_nulls_last())) - 1
    weekly = wr.select(
        "league_key",
        "week",
        "team_key",
        "points_for",
        (F.col("winner_team_key") == F.col("team_key")).cast("int").alias("_h2h"),
        F.when(scored, below).cast("int").alias("all_play_wins"),
        F.when(scored, above).cast("int").alias("all_play_losses"),
        F.when(scored, F.count("points_for").over(lw) - 1 - below - above).cast("int").alias("all_play_ties"),
    )
    lt = ["league_key", "team_key"]
    run_w = running_sum(lt, "week", F.coalesce("all_play_wins", F.lit(0))).cast("int")
    run_l = running_sum(lt, "week", F.coalesce("all_play_losses", F.lit(0))).cast("int")
    run_t = running_sum(lt, "week", F.coalesce("all_play_ties", F.lit(0))).cast("int")
    games = F.col("running_all_play_wins") + F.col("running_all_play_losses") + F.col("running_all_play_ties")
    return (
        weekly.withColumn("running_all_play_wins", run_w)
        .withColumn("running_all_play_losses", run_l)
        .withColumn("running_all_play_ties", run_t)
        .withColumn("running_h2h_wins", running_sum(lt, "week", "_h2h").cast("int"))
        .select(
            "league_key",
            "week",
            "team_key",
            "points_for",
            "all_play_wins",
            "all_play_losses",
            "all_play_ties",
            "running_all_play_wins",
            "running_all_play_losses",
            "running_all_play_ties",
            "running_h2h_wins",
            F.when(
                games > 0, (F.col("running_all_play_wins") + F.col("running_all_play_ties") / 2) / games
            ).alias("all_play_pct"),
        )
    )


def score_corrections(t: Tables) -> DataFrame:
    """Log of score changes after a game was final, to explain standings that moved later.

    Snapshots of a finished game with both scores are taken in load order;
    each whose scores differ from the one before gives a row with the
    scores before and after.  ``lead_changed`` tells whether another team,
    or none, is ahead since.  Live polls and snapshots without a score play
    no part.  One exchange on the game, which holds only its own polls.
    """
    game = Window.partitionBy(*MATCHUP_KEY).orderBy(TS, "team_1_after", "team_2_after")
    final = t.matchups.where("status = 'postevent'").select(
        "league_key",
        *MATCHUP_KEY,
        TS,
        to_decimal("team_1_points", 8, 2).alias("team_1_after"),
        to_decimal("team_2_points", 8, 2).alias("team_2_after"),
    )
    scored = final.where("team_1_after IS NOT NULL AND team_2_after IS NOT NULL")
    before = scored.withColumn("team_1_before", F.lag("team_1_after").over(game)).withColumn(
        "team_2_before", F.lag("team_2_after").over(game)
    )
    lead = lambda when: F.signum(F.col(f"team_1_{when}") - F.col(f"team_2_{when}"))
    return before.where("team_1_before <> team_1_after OR team_2_before <> team_2_after").select(
        "league_key",
        to_int("week").alias("week"),
        "team_1_key",
        "team_2_key",
        F.col(TS).alias("corrected_at"),
        "team_1_before",
        "team_1_after",
        "team_2_before",
        "team_2_after",
        (lead("before") != lead("after")).alias("lead_changed"),
    )


def team_season_summary(t: Tables, standings: DataFrame | None = None) -> DataFrame:
    """One row per team and league-season: record, top finishes, points, best week and final rank.

    Built from the weekly standings with one grouped pass per team (a team
    has at most one row per week); the final values come from the team's
    last week with standings and the best week is the highest score, the
    earlier week on a tie.
    """
    wr = standings if standings is not None else weekly_rankings(t)
    last = F.struct("running_total_wins", "running_total_losses", "overall_rank", "name")
    best = F.when(F.col("points_for").isNotNull(), F.struct((-F.col("points_for")).alias("p"), F.col("week").alias("w")))
    g = wr.groupBy("league_key", "team_key").agg(
        F.count(F.lit(1)).cast("int").alias("weeks"),
        F.sum((F.col("winner_team_key") == F.col("team_key")).cast("int")).cast("int").alias("h2h_wins"),
        F.sum((F.col("points_rank") <= 5).cast("int")).cast("int").alias("top_finishes"),
        F.max_by(last, "week").alias("_last"),
        F.sum("points_for").cast("decimal(18,2)").alias("points_for"),
        F.sum("points_against").cast("decimal(18,2)").alias("points_against"),
        F.min_by(F.struct("week", "points_for"), best).alias("_best"),
    )
    return g.select(
        "league_key",
        "team_key",
        F.col("_last.name").alias("name"),
        "weeks",
        "h2h_wins",
        "top_finishes",
        F.col("_last.running_total_wins").alias("total_wins"),
        F.col("_last.running_total_losses").alias("total_losses"),
        "points_for",
        "points_against",
        F.col("_best.week").alias("best_week"),
        F.col("_best.points_for").alias("best_points"),
        F.col("_last.overall_rank").alias("final_rank"),
    )


def team_owners(t: Tables) -> DataFrame:
    """Each team's first manager from its latest team row over all weeks; teams without one are left out."""
    return latest_rows(t.teams, ["team_key"], ["manager_1_id", "manager_1_name"]).where(~is_blank("manager_1_id"))


def manager_career(t: Tables, summary: DataFrame | None = None) -> DataFrame:
    """Per manager, the record over every league-season they managed a team in.

    A team belongs to the first manager of its latest team row (over all
    weeks), as in the user documents; teams without a manager id are left
    out.  Sums come from the per-team season summaries: team-seasons,
    weeks, head-to-head wins, points for and against, the best final rank
    and how many seasons ended first.  The name is the one of the most
    recently loaded team row.  One grouped aggregate on the manager id,
    combined map-side, so a manager id shared by many teams costs one row
    per task before the shuffle.
    """
    s = summary if summary is not None else team_season_summary(t)
    joined = s.join(team_owners(t), "team_key", "inner")
    return joined.groupBy(F.col("manager_1_id").alias("manager_id")).agg(
        F.max_by("manager_1_name", F.struct(TS, "manager_1_name")).alias("manager_name"),
        F.count(F.lit(1)).cast("int").alias("team_seasons"),
        F.sum("weeks").cast("int").alias("weeks"),
        F.sum("h2h_wins").cast("int").alias("h2h_wins"),
        F.sum("points_for").cast("decimal(18,2)").alias("points_for"),
        F.sum("points_against").cast("decimal(18,2)").alias("points_against"),
        F.min("final_rank").alias("best_final_rank"),
        F.count(F.when(F.col("final_rank") == 1, 1)).cast("int").alias("first_places"),
    )


def manager_rivalries(t: Tables) -> DataFrame:
    """Per pair of managers who met, the record of the first against the second over every game.

    Teams map to managers as in ``manager_career``, so meetings are
    followed across leagues and seasons by manager, not by team key.  One
    row per (manager, opponent manager) from the manager's side: games,
    wins and losses (a tie or unplayed game is a loss for both), points
    for and against.  Games against a team without a manager, and byes,
    are left out.  Only games that were played are paired, and the
    grouped aggregate combines a busy manager's games map-side.
    """
    owners = team_owners(t).select("team_key", "manager_1_id")
    games = team_games(t).where(~is_blank("team_key") & ~is_blank("opponent_key"))
    mine = owners.withColumnRenamed("manager_1_id", "manager_id")
    theirs = owners.select(F.col("team_key").alias("opponent_key"), F.col("manager_1_id").alias("opponent_manager_id"))
    won = F.col("winner_team_key") == F.col("team_key")
    return (
        games.join(mine, "team_key", "inner")
        .join(theirs, "opponent_key", "inner")
        .groupBy("manager_id", "opponent_manager_id")
        .agg(
            F.count(F.lit(1)).cast("int").alias("games"),
            F.count(F.when(won, 1)).cast("int").alias("wins"),
            F.count(F.when(~won | won.isNull(), 1)).cast("int").alias("losses"),
            F.sum("points_for").cast("decimal(18,2)").alias("points_for"),
            F.sum("points_against").cast("decimal(18,2)").alias("points_against"),
        )
    )
