"""Lineups, box scores and team rosters.

Roster history is first reduced to one row per (week, team, player,
selected position) with its newest load time, which is a partial
aggregate: every map task combines its own polls before the shuffle, so a
league polled hourly costs no more shuffle than one polled weekly.  The
slot caps then keep the newest few entries per (week, team, position);
the largest cap is also applied as a literal bound so Spark can limit
each window group on both sides of the exchange.

Everything that gathers arrays groups by one team-week (at most the
roster size) or by one league-week, so groups stay small at any scale.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leaguelens.functions import blank_null, league_of, split_cents, team_number, to_decimal, to_int
from leaguelens.operators import latest_rows
from leaguelens.operators.collect import map_sorted, sorted_entries
from leaguelens.operators.reshape import top_k_by_category
from leaguelens.plans.leagues import league_headers, nfl_state
from leaguelens.plans.scoring import player_week_points
from leaguelens.plans.standings import roster_streaks, weekly_rankings
from leaguelens.rules import DEFAULT_RULES, RESERVE_POSITIONS, LeagueRules
from leaguelens.session import checkpoint_dir
from leaguelens.tables import TS, Tables

# Games whose keys a scan is filtered by, and leagues that are broadcast, at most.
_FEW_GAMES = 20
_FEW_LEAGUES = 200_000


def lineup_entries(t: Tables, rules: LeagueRules = DEFAULT_RULES, newest_slot: bool = False) -> DataFrame:
    """Kept lineup entries: (league_id, week, team_key, roster_id, player_key, selected_position, starter_key).

    Per (week, team, position) the newest entries up to the position's cap
    are kept; ties on load time go to the smaller player key.  Positions
    without a cap are not kept.  A player kept under two positions gives
    two entries, unless ``newest_slot`` first leaves each player only the
    position of the week's newest load, where its points counted.
    """
    slots = t.rosters.select(to_int("week").alias("week"), "team_key", "player_key", "selected_position", TS)
    if newest_slot:
        newest = F.max_by("selected_position", F.struct(TS, "selected_position"))
        reduced = slots.groupBy("week", "team_key", "player_key").agg(newest.alias("selected_position"), F.max(TS).alias("_ts"))
    else:
        reduced = slots.groupBy("week", "team_key", "player_key", "selected_position").agg(F.max(TS).alias("_ts"))
    kept = top_k_by_category(
        reduced,
        ["week", "team_key"],
        "selected_position",
        [F.col("_ts").desc(), F.col("player_key").asc_nulls_first()],
        rules.slot_caps,
    )
    return kept.select(
        league_of("team_key").alias("league_id"),
        "week",
        "team_key",
        team_number("team_key").alias("roster_id"),
        "player_key",
        "selected_position",
        F.when(~F.col("selected_position").isin(*RESERVE_POSITIONS), F.col("player_key")).alias("starter_key"),
    )


def matchup_team_roster(t: Tables, rules: LeagueRules = DEFAULT_RULES, newest_slot: bool = False) -> DataFrame:
    """Lineup entries with each player's weekly fantasy points in that league."""
    pts = player_week_points(t).select(
        F.col("league_key").alias("league_id"), "week", "player_key", F.col("fantasy_points").alias("total_points")
    )
    return lineup_entries(t, rules, newest_slot).join(pts, ["league_id", "week", "player_key"], "left").select(
        "league_id", "week", "team_key", "roster_id", "player_key", "selected_position", "starter_key", "total_points"
    )


def bench_summary(entries: DataFrame) -> DataFrame:
    """Per team-week, starter and bench points and how many bench players beat the weakest starter.

    ``entries`` are scored lineup entries (as from ``matchup_team_roster``).
    Starters are entries with a ``starter_key``; the bench is the ``BN``
    slot (injured reserve is neither).  Entries without points add nothing
    to the sums, which are zero when nothing scored.  ``bench_better`` counts
    bench entries whose points exceed the lowest scoring starter's; it is
    zero when no starter scored.  The window and the aggregate share one
    partitioning by team-week, so the plan shuffles once.
    """
    team_week = ["league_id", "week", "team_key", "roster_id"]
    starter = F.col("starter_key").isNotNull()
    bench = F.col("selected_position") == "BN"
    zero = F.lit(0).cast("decimal(18,2)")
    weakest = F.min(F.when(starter, F.col("total_points"))).over(Window.partitionBy(*team_week))
    return (
        entries.withColumn("_weakest", weakest)
        .groupBy(*team_week)
        .agg(
            F.coalesce(F.sum(F.when(starter, F.col("total_points"))), zero).cast("decimal(18,2)").alias("starter_points"),
            F.coalesce(F.sum(F.when(bench, F.col("total_points"))), zero).cast("decimal(18,2)").alias("bench_points"),
            F.max("_weakest").alias("weakest_starter_points"),
            F.count(F.when(bench & (F.col("total_points") > F.col("_weakest")), 1)).cast("int").alias("bench_better"),
        )
    )


def bench_points(t: Tables, rules: LeagueRules = DEFAULT_RULES) -> DataFrame:
    """Lineup review per team-week: points started, points left on the bench, bench players who beat a starter.

    A player moved during the week counts once, in the newest slot.
    """
    return bench_summary(matchup_team_roster(t, rules, newest_slot=True))


# Started slots reported by position_points, with their column names.
SLOT_COLUMNS = {"QB": "qb_points", "RB": "rb_points", "WR": "wr_points", "TE": "te_points",
                "W/R/T": "flex_points", "DEF": "def_points", "BN": "bench_points"}


def position_points(t: Tables, rules: LeagueRules = DEFAULT_RULES) -> DataFrame:
    """Per team-week, the points scored from each lineup slot: QB, RB, WR, TE, flex, DEF and bench.

    A pivot over the listed slots (no pass to discover them), so it is one
    grouped aggregate on team-week; a slot with no scored entry gives zero.
    A player moved during the week counts once, in the newest slot.
    """
    team_week = ["league_id", "week", "team_key", "roster_id"]
    zero = F.lit(0).cast("decimal(18,2)")
    wide = (
        matchup_team_roster(t, rules, newest_slot=True)
        .groupBy(*team_week)
        .pivot("selected_position", list(SLOT_COLUMNS))
        .agg(F.sum("total_points"))
    )
    return wide.select(
        *team_week,
        *[F.coalesce(F.col(f"`{slot}`"), zero).cast("decimal(18,2)").alias(name) for slot, name in SLOT_COLUMNS.items()],
    )


FLEX_SLOT = "W/R/T"
FLEX_POSITIONS = ("RB", "WR", "TE")


def optimal_lineup(t: Tables, rules: LeagueRules = DEFAULT_RULES) -> DataFrame:
    """Per team-week, the best score the kept players could have started, against the score started.

    Every kept player but injured reserve is available once, at the latest
    primary position of that week.  Each position's slots (the slot caps
    of QB, RB, WR, TE and DEF) take its highest scorers, then the flex
    slots take the highest scorers left among RB, WR and TE; with one
    position per player this greedy choice is the best lineup.  Ties go to
    the smaller player key.  A slot is left empty rather than given to a
    player without points or below zero.  ``points_left`` is ``optimal_points - started_points``,
    where ``started_points`` is the starters' score as in ``bench_points``.

    Each player has one entry, in its newest slot of the week, so both sums
    come from a single pass; both windows partition by team-week after one exchange, and a
    team-week holds at most the roster's entries.
    """
    team_week = ["league_id", "week", "team_key", "roster_id"]
    players = matchup_team_roster(t, rules, newest_slot=True).select(
        *team_week,
        "player_key",
        F.col("total_points").alias("points"),
        (~F.col("selected_position").eqNullSafe("IR")).alias("_available"),
        F.when(F.col("starter_key").isNotNull(), F.col("total_points")).alias("_started"),
    )
    positions = latest_rows(t.rosters, ["week", "team_key", "player_key"], ["primary_position"]).select(
        to_int("week").alias("week"), "team_key", "player_key", "primary_position"
    )
    # as many rows as the lineups, though rosters compress so well that the planner would broadcast them
    positions = positions.hint("merge")
    caps = {p: rules.slot_caps[p] for p in ("QB", "RB", "WR", "TE", "DEF") if p in rules.slot_caps}
    cap = F.lit(0)
    for p, n in caps.items():
        cap = F.when(F.col("primary_position") == p, F.lit(n)).otherwise(cap)
    best_first = [F.col("_available").desc(), F.col("points").desc_nulls_last(), F.col("player_key").asc_nulls_first()]
    by_position = F.row_number().over(Window.partitionBy(*team_week, "primary_position").orderBy(*best_first))
    ranked = (
        players.join(positions, ["week", "team_key", "player_key"], "left")
        .repartition(*team_week)
        .withColumn("_fixed", F.col("_available") & (by_position <= cap))
    )
    flex_candidate = F.col("_available") & ~F.col("_fixed") & F.col("primary_position").isin(*FLEX_POSITIONS)
    flex_order = [F.when(flex_candidate, 0).otherwise(1), *best_first[1:]]
    flex_rank = F.row_number().over(Window.partitionBy(*team_week).orderBy(*flex_order))
    chosen = F.col("_fixed") | (flex_candidate & (flex_rank <= rules.slot_caps.get(FLEX_SLOT, 0)))
    zero = F.lit(0).cast("decimal(18,2)")
    totals = (
        ranked.withColumn("_chosen", chosen)
        .groupBy(*team_week)
        .agg(
            F.coalesce(F.sum(F.when(F.col("_chosen") & (F.col("points") > 0), F.col("points"))), zero).cast("decimal(18,2)").alias("optimal_points"),
            F.coalesce(F.sum("_started"), zero).cast("decimal(18,2)").alias("started_points"),
        )
    )
    return totals.withColumn("points_left", (F.col("optimal_points") - F.col("started_points")).cast("decimal(18,2)"))


def team_lineups(entries: DataFrame) -> DataFrame:
    """One row per (league_id, week, team_key, roster_id) with aligned lineup arrays.

    ``players`` and ``starters`` come from one sorted array of entries, so
    ``starter_points`` lines up with ``starters`` (entries without points
    are left out of ``starter_points``).  ``player_points`` maps each
    player to its weekly points.
    """
    has_points = "total_points" in entries.columns
    fields = [F.col("player_key"), F.col("selected_position"), F.col("starter_key")]
    if has_points:
        fields.append(F.col("total_points"))
    grouped = entries.groupBy("league_id", "week", "team_key", "roster_id").agg(
        F.sort_array(F.collect_list(F.struct(*fields))).alias("_e")
    )
    cols = [
        "league_id",
        "week",
        "team_key",
        "roster_id",
        F.transform("_e", lambda e: e["player_key"]).alias("players"),
        F.transform(F.filter("_e", lambda e: e["starter_key"].isNotNull()), lambda e: e["starter_key"]).alias(
            "starters"
        ),
    ]
    if has_points:
        cols.append(
            F.transform(
                F.filter("_e", lambda e: e["starter_key"].isNotNull() & e["total_points"].isNotNull()),
                lambda e: e["total_points"],
            ).alias("starter_points")
        )
        cols.append(
            map_sorted(F.transform("_e", lambda e: F.struct(e["player_key"].alias("key"), e["total_points"].alias("value")))).alias(
                "player_points"
            )
        )
    return grouped.select(*cols)


def scoped_to_leagues(t: Tables, leagues: DataFrame) -> Tables:
    """The bundle with its team and player tables cut to the given leagues before any window or aggregation.

    The leagues' games, one or a few, are looked up first: all keys start with their game, so scans skip the row
    groups of other seasons.  The league list is broadcast when it is provably small (counted in the same job), so only the
    rows of those leagues are shuffled; otherwise the cut is a shuffle semi-join.
    """
    keep = leagues.select(F.col("league_key").alias("_league"))
    games = keep.groupBy(F.split_part("_league", F.lit("."), F.lit(1)).alias("game")).count().limit(_FEW_GAMES + 1).collect()
    if len(games) <= _FEW_GAMES and sum(g["count"] for g in games) <= _FEW_LEAGUES:
        keep = F.broadcast(keep)

    def cut(df: DataFrame, league: Column, *keys: str) -> DataFrame:
        if 0 < len(games) <= _FEW_GAMES:
            df = df.where(reduce(Column.__or__, [F.col(k).startswith(f"{g.game}.") for k in keys for g in games]))
        return df.join(keep, league == keep["_league"], "left_semi")

    # both sides of a game belong to one league; a bye has one side only
    of_game = league_of(F.coalesce(blank_null("team_1_key"), "team_2_key"))
    return t.replaced(
        rosters=lambda: cut(t.rosters, league_of("team_key"), "team_key"),
        teams=lambda: cut(t.teams, league_of("team_key"), "team_key"),
        matchups=lambda: cut(t.matchups, of_game, "team_1_key", "team_2_key"),
        player_stats=lambda: cut(t.player_stats, F.col("league_key"), "league_key"),
    )


def current_leagues(t: Tables) -> DataFrame:
    """Leagues of the newest season with their size, playoff start and current week."""
    h = league_headers(t)
    state = nfl_state(t, h).select("league_key")
    return h.join(state, "league_key", "left_semi").select(
        "league_key", "num_teams", "playoff_start_week", "current_week"
    )


def season_schedule(t: Tables, standings: DataFrame | None = None) -> DataFrame:
    """Numbered games of the newest season: regular weeks plus the seeded first playoff week.

    Regular games are the latest matchups before the league's playoff week.
    A ten-team league adds its six first-round pairings, seeded by overall
    rank in the last regular week (ties by team number); each team brings
    its own score of the playoff week.  ``matchup_id`` numbers every game
    of the league by week, then by the smaller team number (regular) or
    the playoff id (first round).
    """
    from leaguelens.plans.brackets import round_one_pairings

    cur = current_leagues(t)
    t = scoped_to_leagues(t, cur)
    wr = standings if standings is not None else weekly_rankings(t)
    games = latest_rows(
        t.matchups, ["week", "team_1_key", "team_2_key"], ["team_1_points", "team_2_points"]
    ).select(
        league_of("team_1_key").alias("league_key"),
        to_int("week").alias("week"),
        "team_1_key",
        "team_2_key",
        to_decimal("team_1_points").alias("team_1_points"),
        to_decimal("team_2_points").alias("team_2_points"),
    )
    regular = games.join(cur.select("league_key", "playoff_start_week"), "league_key").where(
        F.col("week") < F.col("playoff_start_week")
    ).select(
        "league_key",
        "week",
        F.lit(None).cast("int").alias("playoff_id"),
        F.least(team_number("team_1_key"), team_number("team_2_key")).alias("_order"),
        "team_1_key",
        "team_2_key",
        "team_1_points",
        "team_2_points",
    )
    playoff = round_one_pairings(t, wr, cur).select(
        "league_key",
        "week",
        "playoff_id",
        F.col("playoff_id").alias("_order"),
        "team_1_key",
        "team_2_key",
        "team_1_points",
        "team_2_points",
    )
    w = Window.partitionBy("league_key").orderBy("week", "_order", "team_1_key", "team_2_key")
    numbered = (
        regular.unionByName(playoff)
        .withColumn("matchup_id", F.row_number().over(w).cast("int"))
        .drop("_order")
    )
    # The schedule is small (one row per game of the newest season) and
    # feeds box scores and both bracket rounds; writing it to the shared
    # checkpoint folder once keeps every later plan shallow.
    checkpoint_dir(t.spark)
    return numbered.checkpoint(eager=True)


def matchup_team_box(t: Tables, rules: LeagueRules = DEFAULT_RULES, schedule: DataFrame | None = None) -> DataFrame:
    """Team-week box score of the newest season, with lineup arrays and per-player points.

    Each numbered game gives one row per side; the missing opponent of a
    bye is dropped.  A team with no lineup gets empty arrays and a
    ``player_points`` of ``{"": null}``.
    """
    sched = schedule if schedule is not None else season_schedule(t)
    sides = sched.select(
        "league_key",
        "week",
        "matchup_id",
        F.inline(
            F.array(
                F.struct(team_number("team_1_key").alias("roster_id"), F.col("team_1_points").alias("points")),
                F.struct(team_number("team_2_key").alias("roster_id"), F.col("team_2_points").alias("points")),
            )
        ),
    ).where(F.col("roster_id").isNotNull() & (F.col("roster_id") != 0))
    lineups = team_lineups(matchup_team_roster(scoped_to_leagues(t, sched.select("league_key").distinct()), rules)).select(
        F.col("league_id").alias("league_key"), "week", "roster_id", "players", "starters", "starter_points", "player_points"
    )
    empty_points = F.create_map(F.lit(""), F.lit(None).cast("decimal(18,2)"))
    return sides.join(lineups, ["league_key", "week", "roster_id"], "left").select(
        "league_key",
        "week",
        "matchup_id",
        "roster_id",
        "points",
        F.array(F.lit(None).cast("decimal(18,2)")).alias("custom_points"),
        F.coalesce("players", F.array().cast("array<string>")).alias("players"),
        F.coalesce("starters", F.array().cast("array<string>")).alias("starters"),
        F.coalesce("starter_points", F.array().cast("array<decimal(18,2)>")).alias("starter_points"),
        F.coalesce("player_points", empty_points).alias("player_points"),
    )


MATCHUP_DOC = ["matchup_id", "roster_id", "points", "custom_points", "players", "starters", "starter_points", "player_points"]


def league_matchups(t: Tables, box: DataFrame | None = None) -> DataFrame:
    """Per league and week, the box-score documents of that week ordered by matchup and roster id."""
    b = box if box is not None else matchup_team_box(t)
    return b.groupBy("league_key", "week").agg(
        sorted_entries([F.col("matchup_id"), F.col("roster_id")], F.struct(*MATCHUP_DOC)).alias("league_matchup")
    )


def waiver_budget_used(t: Tables, rules: LeagueRules = DEFAULT_RULES) -> DataFrame:
    """Per team and week (week > 0), the bidding budget used: budget minus the week's latest balance."""
    tm = latest_rows(t.teams, ["week", "team_key"], ["faab_balance"])
    return tm.select(
        "team_key",
        to_int("week").alias("week"),
        (F.lit(rules.waiver_budget) - to_decimal("faab_balance", 18, 2)).cast("int").alias("budget_used"),
    ).where(F.col("week") > 0)


def roster_team_week(
    t: Tables,
    rules: LeagueRules = DEFAULT_RULES,
    standings: DataFrame | None = None,
) -> DataFrame:
    """Team-week roster document for every team-week with a lineup and standings.

    ``settings`` carries running wins and losses (head-to-head plus top-N
    results), waiver position, budget used, moves and the running points
    split into whole points and hundredths; ``metadata`` carries the
    head-to-head record and streak.
    """
    wr = standings if standings is not None else weekly_rankings(t, rules)
    streaks = roster_streaks(t, wr)
    lineups = team_lineups(lineup_entries(t, rules))
    info = latest_rows(t.teams, ["week", "team_key"], ["number_of_moves", "faab_balance", "waiver_priority"]).select(
        "team_key",
        to_int("week").alias("week"),
        to_int("number_of_moves").alias("total_moves"),
        (F.lit(rules.waiver_budget) - to_decimal("faab_balance", 18, 2)).cast("int").alias("waiver_budget_used"),
        to_int("waiver_priority").alias("waiver_position"),
    ).where(F.col("week") > 0)
    pf_whole, pf_cents = split_cents("running_points_for")
    pa_whole, pa_cents = split_cents("running_points_against")
    settings = F.struct(
        F.col("running_total_wins").cast("int").alias("wins"),
        F.col("running_total_losses").cast("int").alias("losses"),
        F.lit(0).alias("ties"),
        F.col("waiver_position"),
        F.col("waiver_budget_used"),
        F.col("total_moves"),
        pf_whole.cast("int").alias("ppts"),
        pf_cents.alias("ppts_decimal"),
        pf_whole.cast("int").alias("fpts"),
        pf_cents.alias("fpts_decimal"),
        pa_whole.cast("int").alias("fpts_against"),
        pa_cents.alias("fpts_against_decimal"),
    )
    team_week = wr.select("team_key", "week", "running_total_wins", "running_total_losses", "running_points_for", "running_points_against")
    return (
        lineups.join(streaks, ["team_key", "week"], "inner")
        .join(team_week, ["team_key", "week"], "inner")
        .join(info, ["team_key", "week"], "left")
        .select(
            "league_id",
            "week",
            "roster_id",
            F.col("team_key").alias("owner_id"),
            "starters",
            "players",
            F.lit(None).cast("int").alias("taxi"),
            F.lit(None).cast("int").alias("reserve"),
            F.lit(None).cast("string").alias("player_map"),
            F.array(F.lit(None).cast("string")).alias("keepers"),
            F.lit(None).cast("string").alias("co_owners"),
            settings.alias("settings"),
            F.struct("streak", "record").alias("metadata"),
        )
    )


ROSTER_DOC = [
    "week", "taxi", "starters", "settings", "roster_id", "reserve", "players",
    "player_map", "owner_id", "metadata", "league_id", "keepers", "co_owners",
]


def league_rosters(t: Tables, rosters: DataFrame | None = None) -> DataFrame:
    """Per league of the newest season, its current roster documents ordered by roster id.

    The current week is the league's current week, or its latest week with
    roster documents when the current week has none yet (games not scored).
    """
    cur = current_leagues(t).select(F.col("league_key").alias("league_id"), "current_week")
    r = rosters if rosters is not None else roster_team_week(scoped_to_leagues(t, cur.withColumnRenamed("league_id", "league_key")))
    latest = F.max("week").over(Window.partitionBy("league_id"))
    return (
        r.join(cur, "league_id")
        .where(F.col("week") <= F.col("current_week"))
        .withColumn("_latest", latest)
        .where("week = _latest")
        .groupBy("league_id")
        .agg(sorted_entries([F.col("roster_id"), F.col("owner_id")], F.struct(*ROSTER_DOC)).alias("league_rosters"))
    )


__all__ = [
    "lineup_entries",
    "matchup_team_roster",
    "team_lineups",
    "bench_summary",
    "bench_points",
    "optimal_lineup",
    "position_points",
    "current_leagues",
    "season_schedule",
    "matchup_team_box",
    "league_matchups",
    "waiver_budget_used",
    "roster_team_week",
    "league_rosters",
]
