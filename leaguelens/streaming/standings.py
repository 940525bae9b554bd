"""Live standings: recompute only the leagues a micro-batch touched.

Scores arrive as re-polled ``matchups`` rows, including late corrections
weeks after a game, so there is no watermark: every row counts.  Spark's
keyed state holds each league's games with their loads, a time for each
poll.  A micro-batch thus reads only the rows it brings: the state of the
leagues they belong to gives all games of those leagues, which are ranked
and published as the batch's version.  A reader takes every league from
the newest batch that published it, so the published table always equals
the batch standings over everything received.
"""

from __future__ import annotations

import json
from collections.abc import Iterator, Mapping

import pandas as pd
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import DecimalType, IntegerType, LongType, StringType, StructField, StructType, TimestampNTZType

from leaguelens.functions import league_of, to_int
from leaguelens.operators.latest import latest_per_key
from leaguelens.operators.maintenance import dedup_changes
from leaguelens.plans.standings import MATCHUP_KEY, game_sides, rank_weeks, weekly_rankings
from leaguelens.streaming.batches import write_batch
from leaguelens.tables import TS, Tables

TIME_CHANGED = "modified_timestamp"
PUBLISHED = ["league_key", "week", "team_key", "name", "points_for", "running_points_for", "overall_rank", TIME_CHANGED]

# Game columns the standings depend on.
SCORE_COLUMNS = ["team_1_points", "team_2_points", "winner_team_key"]

_GAME = [*MATCHUP_KEY, "league_key", *SCORE_COLUMNS]
_ARRIVAL = [*_GAME, "name"]
_LATEST = StructType([StructField(c, StringType()) for c in [*_GAME, "team_1_name", "team_2_name"]] + [StructField("changed", LongType())])
# Stands for a missing load time, in microseconds; earlier than any other.
NO_TIME = -(1 << 62)


def standings_stamps(matchups: DataFrame) -> DataFrame:
    """(league_key, week, modified_timestamp) for every league-week with games.

    A game last changed at the first load of its final content (later
    identical re-polls change nothing).  A league-week's standings depend
    on the league's games up to that week, so its stamp is the greatest
    such time over those games.  The result depends only on the rows, not
    on the order they arrived in.
    """
    games = latest_per_key(matchups.select(*_GAME, TS), [*MATCHUP_KEY, TS]).drop("league_key")
    changed = dedup_changes(games, MATCHUP_KEY)
    last = changed.groupBy(*MATCHUP_KEY).agg(F.max(TS).alias("_changed"))
    per_week = last.groupBy(league_of("team_1_key").alias("league_key"), to_int("week").alias("week")).agg(
        F.max("_changed").alias("_changed")
    )
    w = Window.partitionBy("league_key").orderBy("week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_week.select("league_key", "week", F.max("_changed").over(w).alias("modified_timestamp"))


def published_standings(t: Tables) -> DataFrame:
    """Weekly standings with the stamp of the newest change behind each row."""
    wr = weekly_rankings(t)
    return wr.join(standings_stamps(t.matchups), ["league_key", "week"], "left").select(*PUBLISHED)


def read_published(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The published table: every league from the newest batch that published it."""
    rows = read_batches_with_id(spark, folder, schema)
    newest = rows.groupBy("league_key").agg(F.max("batch").alias("batch"))
    return rows.join(newest, ["league_key", "batch"], "left_semi").drop("batch")


def read_batches_with_id(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    full = StructType(list(schema.fields) + [StructField("batch", LongType()), StructField("attempt", StringType())])
    try:
        df = spark.read.schema(full).option("basePath", folder).parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], StructType(list(schema.fields) + [StructField("batch", LongType())]))
    chosen = df.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return df.join(chosen, ["batch", "attempt"], "left_semi").drop("attempt")


def stream_standings(
    spark: SparkSession,
    landing: Mapping[str, str],
    schemas: Mapping[str, StructType],
    folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> StructType:
    """Run the live standings stream over landed ``matchups`` and ``teams`` files until caught up.

    Returns the schema of the published table under ``folder/published``.
    """

    def arrivals(table: str, columns: Mapping[str, str]) -> DataFrame:
        reader = spark.readStream.schema(schemas[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        rows = reader.parquet(landing[table])
        at = F.coalesce(F.unix_micros(F.col(TS).cast("timestamp")), F.lit(NO_TIME))
        given = [(F.col(columns[c]) if c in columns else F.lit(None)).cast("string").alias(c) for c in _ARRIVAL]
        return rows.select(league_of(columns["team_1_key"]).alias("league"), at.alias("at"), *given)

    games = arrivals("matchups", {c: c for c in _GAME})
    names = arrivals("teams", {"week": "week", "team_1_key": "team_key", "name": "name"})
    touched = (
        games.withColumn("is_game", F.lit(True))
        .unionByName(names.withColumn("is_game", F.lit(False)))
        .groupBy("league")
        .applyInPandasWithState(league_games, _LATEST, "loads string", "update", GroupStateTimeout.NoTimeout)
    )

    def publish(batch: DataFrame, batch_id: int) -> None:
        write_batch(rank_latest(batch), f"{folder}/published", batch_id)

    q = (
        touched.writeStream.outputMode("update")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return published_schema()


def league_games(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add a league's arrivals to its state and return all its games as they now stand.

    The state maps each game to its contents, and each content to its load times; each team and week to its newest name.
    Of several contents with one load time the smallest counts, as for every latest row.
    """
    games, names = json.loads(state.get[0]) if state.exists else ({}, {})
    for frame in frames:
        rows = frame[_ARRIVAL].astype(object).where(frame[_ARRIVAL].notna(), None)
        for at, is_game, (week, one, two, *content, name) in zip(
            frame["at"].tolist(), frame["is_game"].tolist(), rows.itertuples(index=False, name=None)
        ):
            if is_game:
                add_load(games.setdefault(json.dumps([week, one, two]), {}), json.dumps(content), at)
            else:
                team = json.dumps([week, one])
                old = names.get(team)
                if old is None or at > old[0] or (at == old[0] and _order([name]) < _order([old[1]])):
                    names[team] = [at, name]
    state.update((json.dumps([games, names]),))
    out = []
    for game, loads in games.items():
        week, one, two = json.loads(game)
        content, changed = newest_content(loads)
        sides = [names.get(json.dumps([week, team]), (0, None))[1] for team in (one, two)]
        out.append((week, one, two, *json.loads(content), *sides, changed))
    if out:
        yield pd.DataFrame(out, columns=_LATEST.names)


def _order(values: list) -> list:
    return [(v is not None, v or "") for v in values]


def add_load(loads: dict[str, list[int]], content: str, at: int) -> None:
    """Note that a game was loaded with ``content`` at ``at``; one content stays for each time."""
    for other, times in loads.items():
        if at in times:
            if _order(json.loads(other)) <= _order(json.loads(content)):
                return
            times.remove(at)
    loads.setdefault(content, []).append(at)


def newest_content(loads: dict[str, list[int]]) -> tuple[str, int]:
    """The content loaded last, and since when the scores in it have stood without a change."""
    scores = {c: [v or None for v in json.loads(c)[1:]] for c in loads}
    newest = max((c for c in loads if loads[c]), key=lambda c: max(loads[c]))
    before = max((t for c in loads if scores[c] != scores[newest] for t in loads[c]), default=NO_TIME - 1)
    return newest, min(t for c in loads if scores[c] == scores[newest] for t in loads[c] if t > before)


def rank_latest(games: DataFrame) -> DataFrame:
    """Published standings of leagues given by all their latest games."""
    sides = game_sides(games, "team_1_key", "team_1_name", "team_2_name", "changed")
    name = F.when(F.col("team_key") == F.col("team_1_key"), F.col("team_1_name")).otherwise(F.col("team_2_name"))
    # ordered by week alone, so that all games of a week count for each of its rows
    until = Window.partitionBy("league_key").orderBy("week").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    newest = F.max(F.when(F.col("changed") > NO_TIME, F.col("changed"))).over(until)
    ranked = rank_weeks(sides.withColumn("name", name))
    return ranked.withColumn(TIME_CHANGED, F.timestamp_micros(newest).cast("timestamp_ntz")).select(*PUBLISHED)


def published_schema() -> StructType:
    """Schema of the published standings table."""
    return StructType(
        [
            StructField("league_key", StringType()),
            StructField("week", IntegerType()),
            StructField("team_key", StringType()),
            StructField("name", StringType()),
            StructField("points_for", DecimalType(8, 2)),
            StructField("running_points_for", DecimalType(18, 2)),
            StructField("overall_rank", IntegerType()),
            StructField("modified_timestamp", TimestampNTZType()),
        ]
    )
