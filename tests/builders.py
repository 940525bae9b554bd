"""Small snapshot tables built inside the tests (all names and keys are made up for the tests)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

T0 = dt.datetime(2023, 9, 10, 12, 0, 0)


def load(n: int) -> dt.datetime:
    """The n-th load time of a test, one hour apart."""
    return T0 + dt.timedelta(hours=n)


def text_frame(spark: SparkSession, columns: list[str], rows: list[tuple]) -> DataFrame:
    """Rows of text columns plus a final inserted_timestamp."""
    schema = ", ".join(f"`{c}` string" for c in columns) + ", inserted_timestamp timestamp_ntz"
    return spark.createDataFrame(rows, schema)


MATCHUP_COLS = ["week", "team_1_key", "team_2_key", "league_key", "team_1_points", "team_2_points", "winner_team_key"]
TEAM_COLS = ["week", "team_key", "name", "league_key", "manager_1_id", "manager_1_name", "team_logo_url",
             "faab_balance", "number_of_moves", "waiver_priority"]


def team(league: str, n: int) -> str:
    return f"{league}.t.{n}"


def teams_frame(spark: SparkSession, league: str, n_teams: int, weeks: range, ts: dt.datetime) -> DataFrame:
    rows = [
        (str(w), team(league, i), f"Team {i}", league, f"m{i}", f"manager {i}", "", "90", "1", str(i), ts)
        for w in weeks
        for i in range(1, n_teams + 1)
    ]
    return text_frame(spark, TEAM_COLS, rows)
