"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, folder)``, where ``docs`` is what the stage before kept, and returns a
DataFrame that is written as Parquet and read back before the next stage starts.  All stages but the last return the
columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leaguelens.llm.common import written
from leaguelens.llm.exact_dedup import drop_exact_duplicates
from leaguelens.llm.packing import pack_documents
from leaguelens.llm.quality_classifier import drop_low_quality
from leaguelens.llm.queries import documents, labels
from leaguelens.llm.secret_scan import redact_secrets
from leaguelens.llm.simhash import drop_near_duplicates


def keep_good(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    return drop_low_quality(docs, labels(spark, folder))


def keep_distinct(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_duplicates(docs)


def keep_unlike(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def hide_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace the secrets in all texts by a mark; every document stays."""
    return redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pack the texts into training sequences, one row each."""
    return pack_documents(docs, with_text=True)


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", keep_distinct),
    ("near dedup", keep_unlike),
    ("secret scan", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The packed sequences of all documents in ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
