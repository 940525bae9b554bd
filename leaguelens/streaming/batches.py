"""Exactly-once micro-batch outputs on plain Parquet.

``foreachBatch`` may run a batch again after a restart.  Each run writes
into its own attempt folder ``<table>/batch=<id>/attempt=<uuid>``, and
readers keep one attempt per batch (the first in name order), so a
replayed batch never doubles rows and a failed attempt, which commits no
data files, is simply invisible.  Nothing is ever deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.errors import AnalysisException


def write_batch(df: DataFrame, folder: str, batch_id: int, partition_by: Sequence[str] = ()) -> str:
    """Write one micro-batch's rows as a new attempt of ``batch_id``; returns its path.

    ``partition_by`` lays the attempt out in ``col=value`` folders, so a
    reader that filters or semi-joins on those columns skips the rest.
    """
    path = f"{folder}/batch={batch_id}/attempt={uuid.uuid4().hex}"
    if partition_by:
        # few files a folder, while a large folder still spreads over several tasks
        df = df.hint("rebalance", *[F.col(c) for c in partition_by])
    w = df.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def read_batches(
    spark: SparkSession, folder: str, schema: StructType, partition_fields: Sequence[StructField] = (), before: int | None = None
) -> DataFrame:
    """All committed batches under ``folder``, one attempt per batch.

    ``partition_fields`` are the columns the batches were partitioned by;
    they are kept in the result so that filters on them prune folders.
    ``before`` leaves out that batch and later ones, for a batch that reads
    what came before it and may run again.
    """
    full = StructType(
        list(schema.fields)
        + list(partition_fields)
        + [StructField("batch", LongType()), StructField("attempt", StringType())]
    )
    kept = StructType(list(schema.fields) + list(partition_fields))
    try:
        df = spark.read.schema(full).option("basePath", folder).parquet(folder)
        df.limit(0).collect()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], kept)
    if before is not None:
        df = df.where(F.col("batch") < before)
    chosen = df.groupBy("batch").agg(F.min("attempt").alias("attempt"))
    return df.join(chosen, ["batch", "attempt"], "left_semi").drop("batch", "attempt")
