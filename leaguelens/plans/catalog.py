"""SQL access to the snapshot tables and views, and publishing the documents.

``register_views`` exposes every snapshot table and every view under its
name as a temporary view, so SQL users query them with ``spark.sql``.
``publish_league_documents`` writes each document family as nested JSON.
Frames that several views share (standings, league headers, scored
player weeks) are built once per call and handed to their dependants, so
Spark plans each of them once instead of re-deriving them per view.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.operators.maintenance import write_version
from leaguelens.operators.reshape import sort_rows
from leaguelens.plans import brackets, drafts, leagues, lineups, members, scoring, standings, transactions
from leaguelens.sources.files import write_documents
from leaguelens.tables import SNAPSHOT_TABLES, Tables


def build_views(t: Tables, shared_folder: str | None = None) -> dict[str, DataFrame]:
    """All views by name, built over one bundle of snapshot tables.

    With ``shared_folder``, the standings every later view reads are
    written there once and read back, which cuts their lineage and keeps
    later plans shallow.
    """
    wr = standings.weekly_rankings(t)
    if shared_folder:
        wr = write_version(wr, f"{shared_folder}/weekly_rankings")
    headers = leagues.league_headers(t)
    txn = transactions.league_transaction(t)
    users = members.league_user(t)
    pdata = members.player_data(t)
    long = scoring.scoring_settings_long(t)
    profile = drafts.draft_player_profile(t)
    draft_doc = drafts.draft_document(t, headers)
    schedule = lineups.season_schedule(t, wr)
    box = lineups.matchup_team_box(t, schedule=schedule)
    rtw = lineups.roster_team_week(t, standings=wr)
    r1 = brackets.postseason_round_one(t, schedule)
    r2 = brackets.postseason_round_two(t, r1)
    games = brackets.bracket_games(t, r1, r2)
    return {
        "weekly_rankings": wr,
        "player_stats_points": scoring.player_stats_points(t),
        "matchup_results": standings.matchup_results(t),
        "league_headers": headers,
        "nfl_state": leagues.nfl_state(t, headers),
        "league_user": users,
        "league_users": members.league_users(t, users),
        "league_transaction": txn,
        "league_transactions": transactions.league_transactions(t, txn),
        "player_data": pdata,
        "players_documents": members.players_documents(t, pdata),
        "league_settings": leagues.league_settings(t),
        "scoring_settings_long": long,
        "scoring_settings_wide": scoring.scoring_settings_wide(t, long),
        "league_document": leagues.league_document(t),
        "draft_metadata": drafts.draft_metadata(t, headers),
        "draft_player_profile": profile,
        "draft_picks": drafts.draft_picks(t, profile),
        "draft_settings": drafts.draft_settings(t, headers),
        "draft_document": draft_doc,
        "league_drafts": drafts.league_drafts(t, draft_doc),
        "matchup_team_roster": lineups.matchup_team_roster(t),
        "matchup_team_box": box,
        "roster_streaks": standings.roster_streaks(t, wr),
        "roster_team_week": rtw,
        "league_rosters": lineups.league_rosters(t, rtw),
        "league_matchups": lineups.league_matchups(t, box),
        "postseason_round_one": r1,
        "postseason_round_two": r2,
        "winners_bracket": brackets.winners_bracket(t, games),
        "losers_bracket": brackets.losers_bracket(t, games),
    }


def register_views(spark: SparkSession, t: Tables, shared_folder: str | None = None) -> list[str]:
    """Register every snapshot table and view as a temporary view; return the names."""
    names = []
    for name in SNAPSHOT_TABLES:
        t[name].createOrReplaceTempView(name)
        names.append(name)
    for name, df in build_views(t, shared_folder).items():
        df.createOrReplaceTempView(name)
        names.append(name)
    return names


# Document families and the view each is served from.
DOCUMENT_FAMILIES = {
    "league": "league_document",
    "users": "league_users",
    "transactions": "league_transactions",
    "rosters": "league_rosters",
    "matchups": "league_matchups",
    "drafts": "league_drafts",
    "draft_picks": "draft_picks",
    "winners_bracket": "winners_bracket",
    "losers_bracket": "losers_bracket",
    "players": "players_documents",
    "state": "nfl_state",
}


def publish_league_documents(t: Tables, folder: str) -> DataFrame:
    """Write every document family as JSON lines under ``folder/<family>``, in order of its first column.

    Returns the number of documents each family holds, read back from
    what was written.
    """
    views = build_views(t, shared_folder=f"{folder}/_shared")
    spark = t.spark
    counts = []
    for family, view in DOCUMENT_FAMILIES.items():
        path = f"{folder}/{family}"
        doc = views[view]
        write_documents(sort_rows(doc, [(doc.columns[0], "asc")]), path)
        counts.append(spark.read.text(path).select(F.lit(family).alias("family"), F.lit(path).alias("path")))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.groupBy("family", "path").agg(F.count(F.lit(1)).alias("documents"))
