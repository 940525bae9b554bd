"""League-level views: typed headers, season state, settings and the league document.

These read one latest row per league from ``leagues`` and ``settings``; the
result has one row per league, so joins between them are cheap and no
league-level view shuffles more than the two small latest-row reductions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.functions import blank_null, build_season_link, classify, to_int
from leaguelens.operators import latest_per_key, latest_rows
from leaguelens.plans.scoring import scoring_settings_wide
from leaguelens.rules import SCORING_WEIGHTS
from leaguelens.session import checkpoint_dir
from leaguelens.tables import Tables

# Constant settings of every league settings document, as the serving
# documents define them (name, value), in document order.
CONSTANT_SETTINGS = [
    ("reserve_allow_cov", 1),
    ("reserve_slots", 1),
    ("offseason_adds", 0),
    ("bench_lock", 0),
    ("league_average_match", 1),
    ("max_keepers", 0),
    ("type", 0),
    ("pick_trading", 0),
    ("daily_waivers", 1),
    ("taxi_years", 0),
    ("trade_deadline", 13),
    ("reserve_allow_sus", 0),
    ("reserve_allow_out", 1),
    ("playoff_round_type", 0),
    ("waiver_day_of_week", 2),
    ("taxi_allow_vets", 0),
    ("reserve_allow_dnr", 0),
    ("commissioner_direct_invite", 0),
    ("reserve_allow_doubtful", 0),
    ("waiver_clear_days", 1),
    ("daily_waivers_days", 5461),
    ("taxi_slots", 0),
    ("playoff_type", 0),
    ("daily_waivers_hour", 9),
    ("reserve_allow_na", 0),
    ("draft_rounds", 15),
    ("taxi_deadline", 0),
    ("waiver_bid_min", 0),
    ("capacity_override", 0),
    ("disable_adds", 0),
    ("waiver_budget", 100),
]

# Constants carried by the compact settings table.
COMPACT_CONSTANTS = ["offseason_adds", "bench_lock", "max_keepers", "taxi_slots", "waiver_bid_min", "disable_adds", "reserve_allow_out"]

# Roster slots of the league document by season: from 2023 a second FLEX
# replaces the kicker; 2020 had two IR slots.
ROSTER_SLOTS_FROM_2023 = ["QB", "RB", "RB", "WR", "WR", "TE", "FLEX", "FLEX", "DEF", "BN", "BN", "BN", "BN", "BN", "BN", "IR"]
ROSTER_SLOTS_2020 = ["QB", "RB", "RB", "WR", "WR", "TE", "FLEX", "K", "DEF", "BN", "BN", "BN", "BN", "BN", "BN", "IR", "IR"]
ROSTER_SLOTS_DEFAULT = ["QB", "RB", "RB", "WR", "WR", "TE", "FLEX", "K", "DEF", "BN", "BN", "BN", "BN", "BN", "BN", "IR"]


# Columns each latest-row read keeps; projecting them before the window
# keeps every other column out of the scan and the shuffle.
HEADER_LEAGUE_COLS = [
    "game_code", "draft_status", "name", "league_update_timestamp", "num_teams", "season", "renew", "renewed",
    "start_week", "start_date", "end_week", "end_date", "current_week", "logo_url", "is_finished",
]
HEADER_SETTINGS_COLS = [
    "draft_time", "draft_pick_time", "num_playoff_teams", "num_playoff_consolation_teams", "playoff_start_week",
]
SETTINGS_LEAGUE_COLS = ["current_week", "start_week"]
SETTINGS_SETTINGS_COLS = [
    "waiver_type", "playoff_start_week", "max_teams", "num_playoff_teams", "trade_reject_time", "waiver_time",
    "uses_playoff_reseeding",
]


def latest_leagues(t: Tables, columns: list[str] | None = None) -> DataFrame:
    """Latest leagues row per league_key, with only ``columns`` (default all)."""
    if columns is None:
        return latest_per_key(t.leagues, ["league_key"])
    return latest_rows(t.leagues, ["league_key"], columns)


def latest_settings(t: Tables, columns: list[str] | None = None) -> DataFrame:
    """Latest settings row per league_key, with only ``columns`` (default all)."""
    if columns is None:
        return latest_per_key(t.settings, ["league_key"])
    return latest_rows(t.settings, ["league_key"], columns)


def league_headers(t: Tables) -> DataFrame:
    """Typed league header with draft and playoff settings; leagues without settings drop out."""
    lg = latest_leagues(t, HEADER_LEAGUE_COLS).alias("l")
    st = latest_settings(t, HEADER_SETTINGS_COLS).alias("s")
    return lg.join(st, "league_key", "inner").select(
        "league_key",
        F.col("l.game_code").alias("game_code"),
        F.col("l.draft_status").alias("draft_status"),
        F.col("l.name").alias("name"),
        F.col("l.league_update_timestamp").alias("league_update_timestamp"),
        to_int("l.num_teams").alias("num_teams"),
        to_int("l.season").alias("season"),
        build_season_link("l.renew").alias("renew"),
        build_season_link("l.renewed").alias("renewed"),
        to_int("l.start_week").alias("start_week"),
        F.to_date(blank_null("l.start_date")).alias("start_date"),
        to_int("l.end_week").alias("end_week"),
        F.to_date(blank_null("l.end_date")).alias("end_date"),
        to_int("l.current_week").alias("current_week"),
        F.col("l.logo_url").alias("logo_url"),
        F.concat(F.col("league_key"), F.lit(".draft")).alias("draft_id"),
        F.col("s.draft_time").alias("draft_time"),
        to_int("s.draft_pick_time").alias("draft_pick_time"),
        F.lit("snake").alias("draft_type"),
        to_int("s.num_playoff_teams").alias("num_playoff_teams"),
        to_int("s.num_playoff_consolation_teams").alias("num_playoff_consolation_teams"),
        to_int("s.playoff_start_week").alias("playoff_start_week"),
        to_int("l.is_finished").alias("is_finished"),
    )


def newest_season(headers: DataFrame) -> DataFrame:
    """Header rows of the newest season over all leagues (a global max, one tiny aggregate)."""
    # A window without partitions would pull every header into one task;
    # a global max is one partial aggregate, then a one-row broadcast.
    top = headers.agg(F.max("season").alias("season"))
    return headers.join(F.broadcast(top), "season", "left_semi")


def nfl_state(t: Tables, headers: DataFrame | None = None) -> DataFrame:
    """Season state of each league of the newest season, all as text."""
    h = newest_season(headers if headers is not None else league_headers(t))
    season = F.col("season").cast("string")
    week = F.col("current_week").cast("string")
    return h.select(
        "league_key",
        F.col("start_date").cast("string").alias("season_start_date"),
        (F.col("season") - 1).cast("string").alias("previous_season"),
        season.alias("league_create_season"),
        season.alias("league_season"),
        season.alias("season"),
        F.lit("regular").alias("season_type"),
        week.alias("display_week"),
        week.alias("leg"),
        week.alias("week"),
    )


def league_settings(t: Tables, full: bool = False) -> DataFrame:
    """League settings document: waiver type, playoff start, last scored week, constants.

    ``full`` adds every constant setting of the document; the default keeps
    the compact column set.
    """
    lg = latest_leagues(t, SETTINGS_LEAGUE_COLS).alias("l")
    st = latest_settings(t, SETTINGS_SETTINGS_COLS).alias("s")
    current = to_int("l.current_week")
    cols = [
        F.col("league_key").alias("league_id"),
        current.alias("leg"),
        (current - 1).alias("last_scored_leg"),
        (current - 1).alias("last_report"),
        F.when(F.col("s.waiver_type") == "FR", 2).otherwise(0).alias("waiver_type"),
        to_int("s.playoff_start_week").alias("playoff_week_start"),
        to_int("s.max_teams").alias("num_teams"),
        to_int("s.num_playoff_teams").alias("playoff_teams"),
        to_int("s.trade_reject_time").alias("trade_review_days"),
        to_int("s.waiver_time").alias("daily_waivers_last_ran"),
        to_int("s.uses_playoff_reseeding").alias("playoff_seed_type"),
        to_int("l.start_week").alias("start_week"),
    ]
    values = dict(CONSTANT_SETTINGS)
    names = [k for k, _ in CONSTANT_SETTINGS] if full else COMPACT_CONSTANTS
    consts = [F.lit(values[k]).cast("int").alias(k) for k in names]
    return lg.join(st, "league_key", "inner").select(*cols, *consts)


def league_document(t: Tables) -> DataFrame:
    """One nested league document per league.

    Status, season, roster slots by season, the 42 scoring weights and the
    full settings document are nested as structs; ``to_json`` happens only
    when the documents are written.
    """
    h = league_headers(t)
    wide = scoring_settings_wide(t).drop("game_key")
    sett = league_settings(t, full=True)
    scoring = F.struct(*[F.col(n) for n in SCORING_WEIGHTS])
    settings_cols = [c for c in sett.columns if c != "league_id"] + ["league_id"]
    settings = F.struct(*[F.col(f"st.{c}").alias(c) for c in settings_cols])
    season = F.col("h.season")
    slots = classify(
        [
            (season >= 2023, F.array(*map(F.lit, ROSTER_SLOTS_FROM_2023))),
            (season == 2020, F.array(*map(F.lit, ROSTER_SLOTS_2020))),
        ],
        F.array(*map(F.lit, ROSTER_SLOTS_DEFAULT)),
    )
    null_s = F.lit(None).cast("string")
    return (
        h.alias("h")
        .join(wide.alias("w"), F.col("h.league_key") == F.col("w.league_key"), "left")
        .join(sett.alias("st"), F.col("h.league_key") == F.col("st.league_id"), "left")
        .select(
            F.col("h.league_key").alias("league_id"),
            F.col("h.num_teams").alias("total_rosters"),
            F.col("h.draft_id").alias("draft_id"),
            F.col("h.name").alias("name"),
            null_s.alias("company_id"),
            season.alias("season"),
            F.lit("regular").alias("season_type"),
            F.col("h.game_code").alias("sport"),
            F.lit(0).alias("shard"),
            F.col("h.logo_url").alias("avatar"),
            null_s.alias("last_message_id"),
            null_s.alias("last_read_id"),
            null_s.alias("last_pinned_message_id"),
            F.lit(None).cast("int").alias("last_message_time"),
            null_s.alias("last_message_text_map"),
            null_s.alias("last_message_attachment"),
            F.lit(None).cast("boolean").alias("last_author_is_bot"),
            null_s.alias("last_author_id"),
            null_s.alias("last_author_display_name"),
            null_s.alias("last_author_avatar"),
            F.col("h.renew").alias("previous_league_id"),
            F.when(F.col("h.is_finished") == 1, "complete").otherwise("in_season").alias("status"),
            slots.alias("roster_positions"),
            F.lit(None).cast("int").alias("group_id"),
            F.concat(F.col("h.league_key"), F.lit(".winners_bracket")).alias("bracket_id"),
            F.concat(F.col("h.league_key"), F.lit(".losers_bracket")).alias("loser_bracket_id"),
            F.when(F.col("w.league_key").isNotNull(), scoring).alias("scoring_settings"),
            F.when(F.col("st.league_id").isNotNull(), settings).alias("settings"),
            F.struct(F.lit(0).alias("keeper_deadline")).alias("metadata"),
        )
    )


def league_season_chain(t: Tables) -> DataFrame:
    """Link each league to its previous and next season and to the first league of its chain.

    The chain root is found by pointer doubling: each round joins every
    league to its current ancestor's ancestor, so a chain of n seasons needs
    about log2(n) joins.  Rounds stop when no league moved (checked with one
    small aggregate per round) and are bounded by a fixed maximum.
    """
    checkpoint_dir(t.spark)
    lg = latest_leagues(t, ["season", "renew", "renewed"]).select(
        "league_key",
        to_int("season").alias("season"),
        build_season_link("renew").alias("previous_league_key"),
        build_season_link("renewed").alias("next_league_key"),
    )
    present = lg.select(F.col("league_key").alias("anc"))
    # parent pointer restricted to leagues that are present
    parent = lg.join(present, lg.previous_league_key == present.anc, "left").select(
        "league_key", F.coalesce("anc", "league_key").alias("root")
    )
    for _ in range(40):
        step = parent.alias("a").join(
            parent.alias("b"), F.col("a.root") == F.col("b.league_key"), "left"
        ).select(
            F.col("a.league_key").alias("league_key"),
            F.coalesce(F.col("b.root"), F.col("a.root")).alias("root"),
            (F.coalesce(F.col("b.root"), F.col("a.root")) != F.col("a.root")).alias("moved"),
        )
        step = step.checkpoint(eager=True)
        if not step.where("moved").limit(1).count():
            parent = step.drop("moved")
            break
        parent = step.drop("moved")
    else:
        raise ValueError("the season links of some leagues form a cycle")
    return lg.join(parent, "league_key", "left").select(
        "league_key", "season", "previous_league_key", "next_league_key", F.col("root").alias("chain_root")
    )
