"""Loading landed league responses: files of all endpoints into their snapshot tables.

A store folder holds, beside each other:

* ``responses``: every response whole, with its load time;
* ``rejected``: responses that were not loaded, with the reason;
* ``snapshots/<table>``: the tables, one Parquet dataset each;
* ``contents``: what has been loaded so far, as one list of (column, text) a row.

A load appends only contents that the store lacks or has with a later load time, so loading
files again changes nothing and later files are added by a further load.  ``contents`` is
written last: a load that broke off is made good by running it again, and
readers take the earliest copy of a row that was written twice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leaguelens.functions import blank_null, first_non_blank, is_blank
from leaguelens.session import work_folder
from leaguelens.sources.response_tables import RESPONSE_ENDPOINTS, RESPONSE_TABLES
from leaguelens.sources.versions import new_load_id
from leaguelens.tables import TS

_CONTENT = "array<struct<name:string,value:string>>"
_CONTENTS = f"content {_CONTENT}, {TS} timestamp_ntz, load string, table_name string"


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """The responses stored under ``folder`` as ``endpoint=<e>/season=<s>/league_key=<l>/week=<w>/<file>.json``.

    One row per file, whose load time is the file's own; a part that a path lacks is NULL.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").load(folder)
    part = lambda name: F.nullif(F.url_decode(F.regexp_extract("path", f"/{name}=([^/]*)/", 1)), F.lit(""))
    return files.select(
        F.col("path").alias("response_file"),
        *[part(name).alias(name) for name in ("endpoint", "season", "league_key", "week")],
        F.decode("content", "UTF-8").alias("payload"),
        F.col("modificationTime").cast("timestamp_ntz").alias(TS),
    )


def _lists(lists: dict[str, list[str]]) -> Column:
    return F.create_map(*[x for name, items in lists.items() for x in (F.lit(name), F.array(*map(F.lit, items)))])


def parse_responses(responses: DataFrame) -> DataFrame:
    """``responses`` with ``tables`` (table name to rows, each a map of text) and ``reason``, NULL if the response can be loaded."""
    tables = F.when(F.col("payload").rlike(r"^\s*\{"), F.from_json("payload", "map<string,array<map<string,string>>>"))
    # as a generator's output each payload is parsed once, however often the tables are used
    parsed = responses.select("*", F.explode(F.array(tables)).alias("tables"))
    fed = F.element_at(_lists(RESPONSE_ENDPOINTS), F.col("endpoint"))
    columns = _lists({table: [*names, TS] for table, names in RESPONSE_TABLES.items()})
    strange = lambda table, rows: F.exists(
        F.coalesce(rows, F.array()),
        lambda row: F.size(F.array_except(F.map_keys(row), F.element_at(columns, table))) > 0,
    )
    reason = (
        F.when(F.col("tables").isNull(), "payload is no JSON object of tables")
        .when(fed.isNull(), "unknown endpoint")
        .when(F.size(F.array_except(F.map_keys("tables"), fed)) > 0, "table that the endpoint does not feed")
        .when(F.exists(F.map_entries("tables"), lambda t: strange(t["key"], t["value"])), "column that the table lacks")
    )
    return parsed.withColumn("reason", reason)


def response_contents(parsed: DataFrame) -> DataFrame:
    """``table_name``, ``content`` and the earliest load time of every distinct row in the responses.

    ``content`` lists the non-blank columns by name.  Where a table has a week, a row
    without one takes the response's, else '0'.
    """
    rows = parsed.where("reason IS NULL").select("week", TS, F.explode("tables").alias("table_name", "rows"))
    rows = rows.select("week", TS, "table_name", F.explode("rows").alias("row")).where("row IS NOT NULL")
    weekly = F.col("table_name").isin([t for t, names in RESPONSE_TABLES.items() if "week" in names])
    week = F.struct(F.lit("week").alias("name"), first_non_blank(F.element_at("row", F.lit("week")), "week", F.lit("0")).alias("value"))
    given = F.transform(F.map_entries("row"), lambda e: F.struct(e["key"].alias("name"), e["value"].alias("value")))
    kept = F.filter(given, lambda e: ~is_blank(e["value"]) & (e["name"] != TS) & ~(weekly & (e["name"] == "week")))
    content = F.array_sort(F.when(weekly, F.array_append(kept, week)).otherwise(kept)).cast(_CONTENT)
    return rows.select("table_name", content.alias("content"), TS).groupBy("table_name", "content").agg(F.min(TS).alias(TS))


def write_rows(responses: DataFrame, folder: str) -> DataFrame:
    """Write every row of the loadable responses to ``folder``, one part for each table, and read them back.

    Unlike ``response_contents`` this keeps all copies, so that views can tell what held when.  Columns: ``table_name``, ``row`` (a map of
    text), ``week`` (the response's), the load time and ``place``, which orders rows of one load time: by file name, then as in the file.
    """
    tables = parse_responses(responses).where("reason IS NULL").select("week", "response_file", TS, F.explode("tables").alias("table_name", "rows"))
    rows = tables.select("*", F.posexplode("rows").alias("at", "row")).where("row IS NOT NULL")
    rows = rows.select("row", "week", F.col(TS).cast("timestamp_ntz").alias(TS), F.struct("response_file", "at").alias("place"), "table_name")
    rows.write.partitionBy("table_name").parquet(folder)
    return responses.sparkSession.read.schema(rows.schema).parquet(folder)


def landed_rows(rows: DataFrame, table: str, columns: Sequence[str]) -> DataFrame:
    """``columns`` of one table from ``write_rows``, with load time and ``place``; blank text is NULL, a missing week the response's, else '0'."""
    text = {c: blank_null(F.element_at("row", F.lit(c))) for c in columns}
    if "week" in text:
        text["week"] = first_non_blank(text["week"], "week", F.lit("0"))
    return rows.where(F.col("table_name") == table).select(*[v.alias(c) for c, v in text.items()], TS, "place")


def newest_landed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest of ``landed_rows`` for each key, reduced within each task before it is exchanged."""
    rest = F.struct(*[c for c in rows.columns if c not in (*keys, TS, "place")])
    return rows.groupBy(*keys).agg(F.max_by(rest, F.struct(TS, "place")).alias("newest")).select(*keys, "newest.*")


def landed_contents(spark: SparkSession, store: str) -> DataFrame:
    """Every distinct row loaded into ``store``: ``table_name``, ``content`` and its earliest load time."""
    stored = spark.read.schema(_CONTENTS).parquet(f"{store}/contents")
    return stored.groupBy("table_name", "content").agg(F.min(TS).alias(TS))


def landed_table(spark: SparkSession, store: str, table: str) -> DataFrame:
    """A snapshot table of ``store``, each distinct row once with its earliest load time."""
    columns = RESPONSE_TABLES[table]
    return spark.read.parquet(f"{store}/snapshots/{table}").groupBy(*columns).agg(F.min(TS).alias(TS))


def load_landed_responses(responses: DataFrame, store: str, first: bool = False) -> DataFrame:
    """Load ``responses`` into ``store`` and return all its contents; ``first`` starts a new store.

    ``responses`` has ``response_file``, ``endpoint``, ``season``, ``league_key``, ``week``, ``payload`` and the load time.  A response
    that is no JSON object, comes from an unknown endpoint, or holds a table or column that doesn't belong there is
    rejected whole; all others load.  Missing, NULL and empty members give nothing.
    """
    spark, load = responses.sparkSession, f"load={new_load_id()}"
    responses.write.parquet(f"{store}/responses/{load}")
    parsed = parse_responses(spark.read.schema(responses.schema).parquet(f"{store}/responses/{load}"))
    parsed.where("reason IS NOT NULL").drop("tables").write.parquet(f"{store}/rejected/{load}")
    new = response_contents(parsed)
    if not first:
        known = landed_contents(spark, store).withColumnRenamed(TS, "known")
        new = new.join(known, ["table_name", "content"], "left").where(f"known IS NULL OR known > {TS}").drop("known")
    staged = work_folder(spark, "landed-contents")
    new.write.partitionBy("table_name").parquet(staged)
    new = spark.read.schema(_CONTENTS).parquet(staged).drop("load")
    for table, columns in RESPONSE_TABLES.items():
        row = new.where(F.col("table_name") == table).select(F.map_from_entries("content").alias("row"), TS)
        row.select(*[F.element_at("row", F.lit(c)).alias(c) for c in columns], TS).write.parquet(f"{store}/snapshots/{table}/{load}")
    new.write.partitionBy("table_name").parquet(f"{store}/contents/{load}")
    return landed_contents(spark, store)
