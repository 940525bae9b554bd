"""Incremental loading of landed snapshot files.

Each table's landing folder is read as a file stream and appended to its
snapshot folder by Spark's file sink, whose commit log under the
checkpoint makes every file count exactly once across stops and
restarts.  ``trigger(availableNow=True)`` processes what has landed and
stops, so the same job serves a scheduled run or a catch-up after an
outage.  Repeat removal then runs as the batch load does.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from leaguelens.operators.maintenance import dedup_first
from leaguelens.tables import TS


def stream_ingest(
    spark: SparkSession,
    landing: Mapping[str, str],
    schemas: Mapping[str, StructType],
    folder: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
) -> dict[str, str]:
    """Append every newly landed file of each table to ``folder/snapshots/<table>``.

    ``landing`` maps a table to its landing folder of Parquet files;
    ``checkpoint`` keeps each table's progress.  Returns the snapshot
    folder of every table.
    """
    out = {}
    for table, path in landing.items():
        reader = spark.readStream.schema(schemas[table])
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        target = f"{folder}/snapshots/{table}"
        q = (
            reader.parquet(path)
            .writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint}/{table}")
            .trigger(availableNow=True)
            .start(target)
        )
        q.awaitTermination()
        out[table] = target
    return out


def row_hash(df: DataFrame, exclude: tuple[str, ...] = (TS,)) -> Column:
    """SHA-256 over the row's columns in declared order; NULL and '' hash differently.

    Values are joined with U+0001 and NULL is written as U+0002, so the
    digest is the hex SHA-256 of that text.
    """
    parts = [
        F.coalesce(F.col(c).cast(StringType()), F.lit("\u0002"))
        for c in df.columns
        if c not in exclude
    ]
    return F.sha2(F.concat_ws("\u0001", *parts), 256)


def deduplicated_snapshots(spark: SparkSession, snapshot_folder: str) -> DataFrame:
    """The snapshot table as the batch load keeps it: blank as NULL, earliest copy of each content."""
    return dedup_first(spark.read.parquet(snapshot_folder))
