"""The corpus operators over a folder of tables, with the settings used in production.

Each function takes a session and a folder holding ``documents.parquet`` (``labels.parquet`` where
a model learns from it, ``embeddings.parquet`` for the vectors) and returns one result for all rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from leaguelens.llm.exact_dedup import exact_duplicates
from leaguelens.llm.filter_audit import audit_filters
from leaguelens.llm.packing import pack_documents
from leaguelens.llm.quality_classifier import score_quality
from leaguelens.llm.quality_rules import quality_rules
from leaguelens.llm.secret_scan import scan_secrets
from leaguelens.llm.sentence_pieces import decode, encode, read_vocabulary
from leaguelens.llm.sharding import assign_shards
from leaguelens.llm.simhash import near_duplicates
from leaguelens.llm.suffix_dedup import remove_repeats
from leaguelens.llm.toxicity import score_toxicity
from leaguelens.llm.whitening import whiten


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/labels.parquet")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all documents by SimHash fingerprints."""
    return near_duplicates(documents(spark, folder))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learnt toxicity score of every document."""
    return score_toxicity(documents(spark, folder), labels(spark, folder))


def piece_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """SentencePiece tokens of every document, and the digest of the text decoded from them.

    ``model`` is the path of the model file, by default ``piece_bpe_32k.model`` in ``TOKENIZER_DIR``.
    """
    vocabulary = read_vocabulary(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    both = decode(encode(documents(spark, folder), vocabulary), vocabulary)
    return both.select("doc_id", F.size("ids").alias("n_tokens"), "ids", F.sha2("text", 256).alias("text_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere."""
    return remove_repeats(documents(spark, folder))


def exact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The document that stays for each distinct text."""
    return exact_duplicates(documents(spark, folder))


def shards(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes."""
    return assign_shards(documents(spark, folder), 24)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences."""
    return pack_documents(documents(spark, folder)).drop("texts")


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts and compression verdict of every document."""
    return quality_rules(documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Learnt quality score of every document."""
    return score_quality(documents(spark, folder), labels(spark, folder))


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in every document."""
    return scan_secrets(documents(spark, folder))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each text filter removes in every order of the filters, by language."""
    return audit_filters(documents(spark, folder), labels(spark, folder))


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of every embedding on the four strongest components, scaled to variance 1."""
    return whiten(spark.read.parquet(f"{folder}/embeddings.parquet"))
