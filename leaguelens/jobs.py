"""Named jobs: each takes a SparkSession and a folder of snapshot tables.

The folder holds one Parquet dataset per snapshot table,
``<root>/<table>.parquet``.  Each job reads only the tables it needs and
returns a lazy DataFrame; nothing runs until the caller writes or
collects it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguelens.functions import to_int
from leaguelens.operators import latest_per_key, maintenance
from leaguelens.plans import brackets, catalog, drafts, history, leagues, lineups, market, members, odds, projections, records, scoring, standings, transactions, waivers
from leaguelens.session import work_folder
from leaguelens.sources import calendar, files, keys, landed
from leaguelens.tables import SNAPSHOT_TABLES, TS, load_tables


def weekly_rankings(spark: SparkSession, root: str) -> DataFrame:
    return standings.weekly_rankings(load_tables(spark, root))


def matchup_results(spark: SparkSession, root: str) -> DataFrame:
    return standings.matchup_results(load_tables(spark, root))


def roster_streaks(spark: SparkSession, root: str) -> DataFrame:
    return standings.roster_streaks(load_tables(spark, root))


def final_standings(spark: SparkSession, root: str) -> DataFrame:
    return standings.final_standings(load_tables(spark, root))


def head_to_head(spark: SparkSession, root: str) -> DataFrame:
    return standings.head_to_head(load_tables(spark, root))


def manager_career(spark: SparkSession, root: str) -> DataFrame:
    return standings.manager_career(load_tables(spark, root))


def manager_rivalries(spark: SparkSession, root: str) -> DataFrame:
    return standings.manager_rivalries(load_tables(spark, root))


def score_corrections(spark: SparkSession, root: str) -> DataFrame:
    return standings.score_corrections(load_tables(spark, root))


def all_play_record(spark: SparkSession, root: str) -> DataFrame:
    return standings.all_play_record(load_tables(spark, root))


def team_season_summary(spark: SparkSession, root: str) -> DataFrame:
    return standings.team_season_summary(load_tables(spark, root))


def player_stats_points(spark: SparkSession, root: str) -> DataFrame:
    return scoring.player_stats_points(load_tables(spark, root))


def player_week_points(spark: SparkSession, root: str) -> DataFrame:
    return scoring.player_week_points(load_tables(spark, root))


def player_season_points(spark: SparkSession, root: str) -> DataFrame:
    return scoring.player_season_points(load_tables(spark, root))


def scoring_categories(spark: SparkSession, root: str) -> DataFrame:
    return scoring.scoring_categories(load_tables(spark, root))


def scoring_settings_long(spark: SparkSession, root: str) -> DataFrame:
    return scoring.scoring_settings_long(load_tables(spark, root))


def scoring_settings_wide(spark: SparkSession, root: str) -> DataFrame:
    return scoring.scoring_settings_wide(load_tables(spark, root))


def league_headers(spark: SparkSession, root: str) -> DataFrame:
    return leagues.league_headers(load_tables(spark, root))


def nfl_state(spark: SparkSession, root: str) -> DataFrame:
    return leagues.nfl_state(load_tables(spark, root))


def league_settings(spark: SparkSession, root: str) -> DataFrame:
    return leagues.league_settings(load_tables(spark, root))


def league_document(spark: SparkSession, root: str) -> DataFrame:
    return leagues.league_document(load_tables(spark, root))


def league_season_chain(spark: SparkSession, root: str) -> DataFrame:
    return leagues.league_season_chain(load_tables(spark, root))


def league_user(spark: SparkSession, root: str) -> DataFrame:
    return members.league_user(load_tables(spark, root))


def league_users(spark: SparkSession, root: str) -> DataFrame:
    return members.league_users(load_tables(spark, root))


def player_data(spark: SparkSession, root: str) -> DataFrame:
    return members.player_data(load_tables(spark, root))


def players_documents(spark: SparkSession, root: str) -> DataFrame:
    return members.players_documents(load_tables(spark, root))


def league_transaction(spark: SparkSession, root: str) -> DataFrame:
    return transactions.league_transaction(load_tables(spark, root))


def league_transactions(spark: SparkSession, root: str) -> DataFrame:
    return transactions.league_transactions(load_tables(spark, root))


def transaction_moves(spark: SparkSession, root: str) -> DataFrame:
    return transactions.transaction_moves(load_tables(spark, root))


def draft_metadata(spark: SparkSession, root: str) -> DataFrame:
    return drafts.draft_metadata(load_tables(spark, root))


def draft_settings(spark: SparkSession, root: str) -> DataFrame:
    return drafts.draft_settings(load_tables(spark, root))


def draft_player_profile(spark: SparkSession, root: str) -> DataFrame:
    return drafts.draft_player_profile(load_tables(spark, root))


def draft_picks(spark: SparkSession, root: str) -> DataFrame:
    return drafts.draft_picks(load_tables(spark, root))


def draft_value(spark: SparkSession, root: str) -> DataFrame:
    return drafts.draft_value(load_tables(spark, root))


def draft_document(spark: SparkSession, root: str) -> DataFrame:
    return drafts.draft_document(load_tables(spark, root))


def league_drafts(spark: SparkSession, root: str) -> DataFrame:
    return drafts.league_drafts(load_tables(spark, root))


def matchup_team_roster(spark: SparkSession, root: str) -> DataFrame:
    return lineups.matchup_team_roster(load_tables(spark, root))


def bench_points(spark: SparkSession, root: str) -> DataFrame:
    return lineups.bench_points(load_tables(spark, root))


def optimal_lineup(spark: SparkSession, root: str) -> DataFrame:
    return lineups.optimal_lineup(load_tables(spark, root))


def position_points(spark: SparkSession, root: str) -> DataFrame:
    return lineups.position_points(load_tables(spark, root))


def pickup_points(spark: SparkSession, root: str) -> DataFrame:
    return transactions.pickup_points(load_tables(spark, root))


def trade_review(spark: SparkSession, root: str) -> DataFrame:
    return transactions.trade_review(load_tables(spark, root))


def weekly_lineup(spark: SparkSession, root: str) -> DataFrame:
    """Lineups as they ended each week: every player once, in the newest slot, with points."""
    return lineups.matchup_team_roster(load_tables(spark, root), newest_slot=True)


def matchup_team_box(spark: SparkSession, root: str) -> DataFrame:
    return lineups.matchup_team_box(load_tables(spark, root))


def league_matchups(spark: SparkSession, root: str) -> DataFrame:
    return lineups.league_matchups(load_tables(spark, root))


def roster_team_week(spark: SparkSession, root: str) -> DataFrame:
    return lineups.roster_team_week(load_tables(spark, root))


def league_rosters(spark: SparkSession, root: str) -> DataFrame:
    return lineups.league_rosters(load_tables(spark, root))


def waiver_budget_used(spark: SparkSession, root: str) -> DataFrame:
    return lineups.waiver_budget_used(load_tables(spark, root))


def postseason_round_one(spark: SparkSession, root: str) -> DataFrame:
    return brackets.postseason_round_one(load_tables(spark, root))


def postseason_round_two(spark: SparkSession, root: str) -> DataFrame:
    return brackets.postseason_round_two(load_tables(spark, root))


def winners_bracket(spark: SparkSession, root: str) -> DataFrame:
    return brackets.winners_bracket(load_tables(spark, root))


def losers_bracket(spark: SparkSession, root: str) -> DataFrame:
    return brackets.losers_bracket(load_tables(spark, root))


def assign_bracket_ids(spark: SparkSession, root: str) -> DataFrame:
    return brackets.assign_bracket_ids(load_tables(spark, root))


def distinct_player_keys(spark: SparkSession, root: str) -> DataFrame:
    return keys.distinct_player_keys(load_tables(spark, root).rosters)


def batch_keys(spark: SparkSession, root: str) -> DataFrame:
    return keys.batch_keys(keys.distinct_player_keys(load_tables(spark, root).rosters))


def team_keys(spark: SparkSession, root: str) -> DataFrame:
    return keys.team_keys(load_tables(spark, root).leagues)


def assign_season(spark: SparkSession, root: str) -> DataFrame:
    loads = load_tables(spark, root).teams.select(TS).distinct()
    return calendar.assign_season(loads, TS).select(TS, "season", "anchor")


def season_calendar(spark: SparkSession, root: str) -> DataFrame:
    lg = load_tables(spark, root).leagues
    return calendar.season_calendar(lg.select(to_int("season").alias("season")))


def assign_week(spark: SparkSession, root: str) -> DataFrame:
    loads = load_tables(spark, root).player_stats.select(TS).distinct()
    return calendar.assign_week(loads, TS).select(TS, "season", "week")


def dedup_snapshots_first(spark: SparkSession, root: str) -> DataFrame:
    """Keep each player_stats content's earliest snapshot, written as a new version."""
    df = maintenance.dedup_snapshots(load_tables(spark, root).player_stats, TS, "first")
    return maintenance.write_version(df, work_folder(spark, "player_stats_dedup_first"))


def dedup_snapshots_changes(spark: SparkSession, root: str) -> DataFrame:
    """Drop matchups snapshots that repeat their key's previous one, written as a new version."""
    m = load_tables(spark, root).matchups
    df = maintenance.dedup_snapshots(m, TS, "changes", SNAPSHOT_TABLES["matchups"].key)
    out = maintenance.write_version(df, work_folder(spark, "matchups_dedup_changes"))
    return out.select(
        "week", "team_1_key", "team_2_key", "team_1_points", "team_2_points", "winner_team_key", "status", TS
    )


# Keys checked per table, each together with the load time.
PRIMARY_KEY_CHECKS = {
    "teams": ["week", "team_key"],
    "matchups": ["week", "team_1_key", "team_2_key"],
    "rosters": ["week", "team_key", "player_key"],
    "player_stats": ["week", "player_key", "stat_id", "league_key"],
    "roster_moves": ["transaction_key"],
    "draft_results": ["league_key", "player_key"],
}


def check_primary_keys(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    parts = [maintenance.check_primary_key(t[name], k, name) for name, k in PRIMARY_KEY_CHECKS.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# (child table, child column, parent table, parent column) references checked.
FOREIGN_KEY_CHECKS = [
    ("teams", "league_key", "leagues", "league_key"),
    ("matchups", "team_1_key", "teams", "team_key"),
    ("matchups", "team_2_key", "teams", "team_key"),
    ("rosters", "team_key", "teams", "team_key"),
    ("draft_results", "team_key", "teams", "team_key"),
]


def check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    t = load_tables(spark, root)
    parts = [
        maintenance.check_foreign_key(t[c], cc, t[p], pc, f"{c}.{cc}->{p}.{pc}") for c, cc, p, pc in FOREIGN_KEY_CHECKS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def csv_round_trip(spark: SparkSession, root: str) -> DataFrame:
    m = load_tables(spark, root).matchups
    return files.csv_round_trip(m, work_folder(spark, "matchups_csv"))


def register_views(spark: SparkSession, root: str) -> DataFrame:
    """Register every table and view for SQL and return their names."""
    names = catalog.register_views(spark, load_tables(spark, root), work_folder(spark, "views"))
    return spark.createDataFrame([(name,) for name in names], "view_name string")


def publish_league_documents(spark: SparkSession, root: str) -> DataFrame:
    return catalog.publish_league_documents(load_tables(spark, root), work_folder(spark, "documents"))


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Newest roster row per (week, team, player); a NULL week is a key value of its own."""
    return latest_per_key(load_tables(spark, root).rosters, SNAPSHOT_TABLES["rosters"].key)


def record_book(spark: SparkSession, root: str) -> DataFrame:
    return records.record_book(load_tables(spark, root))


def playoff_odds(spark: SparkSession, root: str) -> DataFrame:
    return odds.playoff_odds(load_tables(spark, root))


def projection_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return projections.projection_accuracy(load_tables(spark, root), spark.read.parquet(f"{root}/feed_responses.parquet"))


def free_agents(spark: SparkSession, root: str) -> DataFrame:
    return waivers.free_agents(load_tables(spark, root))


def load_landed_responses(spark: SparkSession, root: str) -> DataFrame:
    """Load all landed responses into a new store and return its contents."""
    responses = spark.read.parquet(f"{root}/league_responses.parquet")
    return landed.load_landed_responses(responses, work_folder(spark, "league-store"), first=True)


def _season_rows(spark: SparkSession, root: str) -> DataFrame:
    return landed.write_rows(spark.read.parquet(f"{root}/season_responses.parquet"), work_folder(spark, "season-rows"))


def standings_history(spark: SparkSession, root: str) -> DataFrame:
    """Standings as they stood at any load time, from the landed responses of a season."""
    return history.standings_history(_season_rows(spark, root))


def player_market(spark: SparkSession, root: str) -> DataFrame:
    """Players added and dropped in each of the provider's own weeks, from the landed responses of a season."""
    return market.player_market(_season_rows(spark, root))
