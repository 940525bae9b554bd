"""Exact deduplication by grouping text digests in two levels.

Each document gives a digest of its normalised text.  The documents are dealt
into runs, and Spark's own aggregates merge the runs level by level: at each
level ``FAN_IN`` runs of the level below meet, and every digest keeps its
smallest document id and its count.  They stand in for merging sorted runs; no
order is needed.  A text that fills a large part of the corpus is therefore
reduced to one row per run before it ever meets itself, and after the last
level there is one row per distinct text.

A merge is verified: digests only merge if the texts also agree in length and
in a second hash that is independent of the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leaguelens.llm.common import SPACES, keep_rows, row_key, text_of, written

FAN_IN = 16
LEVELS = 2
_TEXT = ["digest", "n_bytes", "check"]


def _digests(docs: DataFrame) -> DataFrame:
    norm = docs.select("doc_id", row_key().alias("key"), F.regexp_replace(text_of(), SPACES, " ").alias("norm"))
    return norm.select(
        "doc_id",
        "key",
        F.unhex(F.sha2("norm", 256)).alias("digest"),
        F.octet_length("norm").alias("n_bytes"),
        F.xxhash64("norm").alias("check"),
    )


def merge_runs(digests: DataFrame) -> DataFrame:
    """One row per distinct text: its digest columns, ``keep_id``, ``keep_key`` and ``group_size``."""
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key")
    runs = digests.select(
        *_TEXT, F.pmod(F.xxhash64("key"), F.lit(FAN_IN**LEVELS)).alias("run"), first.alias("first"), F.lit(1).cast("long").alias("n")
    )
    for _ in range(LEVELS):
        runs = (
            runs.withColumn("run", F.floor(F.col("run") / FAN_IN))
            .groupBy("run", *_TEXT)
            .agg(F.min("first").alias("first"), F.sum("n").alias("n"))
        )
    return runs.select(*_TEXT, F.col("first.doc_id").alias("keep_id"), F.col("first.key").alias("keep_key"), F.col("n").alias("group_size"))


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Per document, the document that stays for its text.

    Texts are equal if they are identical after replacing each run of ASCII
    white space by one space; a NULL text counts as empty.  Of equal texts the
    row with the smallest ``doc_id`` stays (a NULL id only if there is no
    other).  Rows that repeat both id and text come back as often as they
    occur, and one of them is ``kept``.  An empty table gives an empty result.

    Columns: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.
    """
    digests = written(_digests(docs), "text-digests")
    rows = digests.groupBy("key", *_TEXT).agg(F.first("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
    joined = rows.join(merge_runs(digests), _TEXT)
    return joined.select(
        "doc_id",
        "keep_id",
        "group_size",
        F.explode(F.transform(F.sequence(F.lit(1), F.col("copies").cast("int")), lambda i: (i == 1) & (F.col("key") == F.col("keep_key")))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each distinct text, all columns unchanged."""
    return keep_rows(docs, merge_runs(_digests(docs)).select(F.col("keep_key").alias("key")))
