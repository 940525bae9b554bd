"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leaguelens.session import work_folder

SPACES = r"[\x20\x09-\x0D]+"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage: what was computed survives a lost executor, and several
    readers share it.
    """
    spark = df.sparkSession
    path = work_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def text_of(name: str = "text") -> Column:
    """The text, a NULL one as empty."""
    return F.coalesce(F.col(name), F.lit(""))


def row_key(doc_id: str = "doc_id", text: str = "text") -> Column:
    """16 bytes that name a document by its id and whole text; never NULL."""
    return F.unhex(F.md5(F.concat_ws(":", F.coalesce(F.col(doc_id).cast("string"), F.lit("-")), text_of(text))))


def keep_rows(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``keys`` (a column ``key``, distinct).

    Of rows that share id and text one stays.  All columns come back
    unchanged, whatever their names.
    """
    rows = docs.select(row_key().alias("key"), F.struct("*").alias("row"))
    return rows.join(keys, "key").dropDuplicates(["key"]).select("row.*")


def held_out(doc_id: str = "doc_id", of: int = 4) -> Column:
    """True for the ids kept apart from training, one in ``of``."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % of == 2


def clean_labels(labels: DataFrame, label: str) -> DataFrame:
    """One row per labelled document: ``doc_id`` and ``label`` 0 or 1.

    Rows without id or label are left out; of contradicting rows the majority
    counts, a tie as 1.
    """
    return (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy("doc_id")
        .agg((F.avg(label) >= 0.5).cast("double").alias("label"))
    )
