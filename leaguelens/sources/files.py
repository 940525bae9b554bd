"""File sinks and sources: quoted CSV transfer, raw archives and JSON documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leaguelens.operators.maintenance import blank_to_null

# CSV options that keep text byte for byte: every field quoted, quotes
# doubled, line breaks inside fields, leading and trailing spaces kept and
# load times written with all six fraction digits.
CSV_OPTIONS = {
    "header": "true",
    "quoteAll": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as quoted CSV with a header into a new folder."""
    df.write.mode("errorifexists").options(**CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a quoted CSV folder with the declared schema; '' and NULL both come back as NULL."""
    return blank_to_null(spark.read.schema(schema).options(**CSV_OPTIONS).csv(path))


def csv_round_trip(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as quoted CSV and read it back with the same schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def write_documents(df: DataFrame, path: str) -> None:
    """Write nested documents as JSON lines, keeping NULL members."""
    df.write.mode("errorifexists").option("ignoreNullFields", "false").json(path)
