"""Weekly player feed: projections and the player directory.

Projections land as JSON records, one per player and week, each holding
an ``info`` part, a nested ``player`` profile with an open ``metadata``
object, and a sparse ``stats`` object.  The directory lands as JSON
objects keyed by player id (any number of entries per line).  Both are
split into flat tables with plain column expressions: no record is
handled one at a time, and sparse objects stay maps until they are
widened with a schema discovered over all rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from leaguelens.functions import blank_null
from leaguelens.operators.maintenance import dedup_changes

# Fields of a projection record that form the info table.
INFO_FIELDS = [
    "opponent", "company", "team", "player_id", "game_id", "sport",
    "season_type", "season", "week", "category", "date",
]

PROFILE_TYPE = T.StructType(
    [
        T.StructField("first_name", T.StringType()),
        T.StructField("last_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("team", T.StringType()),
        T.StructField("fantasy_positions", T.ArrayType(T.StringType())),
        T.StructField("injury_status", T.StringType()),
        T.StructField("news_updated", T.LongType()),
        T.StructField("metadata", T.MapType(T.StringType(), T.StringType())),
    ]
)

PROJECTION_SCHEMA = T.StructType(
    [T.StructField(f, T.StringType()) for f in INFO_FIELDS]
    + [
        T.StructField("player", PROFILE_TYPE),
        T.StructField("stats", T.MapType(T.StringType(), T.DoubleType())),
    ]
)

OVERRIDE_PREFIX = "injury_override"


def read_json_records(
    spark: SparkSession, path: str, schema: T.StructType = PROJECTION_SCHEMA, multi_line: bool = True
) -> DataFrame:
    """One row per record: ``multi_line`` files each hold one JSON array, else one record per line."""
    return spark.read.schema(schema).option("multiLine", str(multi_line).lower()).json(path)


def read_json_keyed(spark: SparkSession, path: str, id_col: str = "sleeper_id", whole_file: bool = False) -> DataFrame:
    """One row per entry of JSON objects keyed by id: ``(id_col, value)``, value as JSON text.

    By default each line is one object and may hold any number of entries,
    so a large directory spreads over as many lines and tasks as it is
    given.  ``whole_file`` reads each file as one (possibly pretty-printed)
    object, as a single directory response arrives; such a file is parsed
    by one task.
    """
    lines = spark.read.text(path, wholetext=whole_file)
    return lines.select(F.explode(F.from_json("value", "map<string,string>")).alias(id_col, "value"))


def fold_prefixed_keys(m: Column, prefix: str = OVERRIDE_PREFIX) -> Column:
    """Replace keys ``<prefix>_<x>`` by one key ``<prefix>`` whose value is ``x``.

    Only true prefixes match.  With several such keys the greatest suffix
    wins; their original values are discarded.  Other keys are kept.
    """
    marker = prefix + "_"
    suffixes = F.filter(F.map_keys(m), lambda k: k.startswith(marker))
    best = F.array_max(F.transform(suffixes, lambda k: k.substr(F.lit(len(marker) + 1), F.length(k))))
    rest = F.map_filter(m, lambda k, v: ~k.startswith(marker) & ~((k == prefix) & (F.size(suffixes) > 0)))
    return F.when(m.isNull(), m).when(
        F.size(suffixes) > 0, F.map_concat(rest, F.create_map(F.lit(prefix), best))
    ).otherwise(m)


def _keyed(m: Column, id_name: str, id_value: Column, week: Column) -> Column:
    """A metadata map with the record's id and week added; a NULL map gives a key-only map."""
    ids = F.create_map(F.lit(id_name), id_value, F.lit("week"), week.cast("string"))
    base = F.coalesce(m, F.create_map().cast("map<string,string>"))
    return F.map_concat(F.map_filter(base, lambda k, v: ~k.isin(id_name, "week")), ids)


def split_projections(df: DataFrame, carry: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Split projection records into ``info``, ``player``, ``metadata`` and ``stats`` frames.

    Every frame carries ``player_id``, ``week`` and the ``carry`` columns.  The player frame has
    one row per listed fantasy position (a profile without positions
    keeps one row); the metadata frame folds override keys; a record
    without metadata still gives a key-only metadata row.
    """
    info = df.select(*INFO_FIELDS)
    player = df.select(
        "player_id",
        "week",
        *carry,
        *[F.col(f"player.{f.name}").alias(f.name) for f in PROFILE_TYPE.fields if f.name not in ("metadata", "fantasy_positions")],
        F.explode_outer("player.fantasy_positions").alias("fantasy_positions"),
    )
    metadata = df.select(
        "player_id",
        "week",
        *carry,
        fold_prefixed_keys(_keyed(F.col("player.metadata"), "player_id", F.col("player_id"), F.col("week"))).alias(
            "metadata"
        ),
    )
    stats = df.select("player_id", "week", *carry, F.coalesce("stats", F.create_map().cast("map<string,double>")).alias("stats"))
    return {"info": info, "player": player, "metadata": metadata, "stats": stats}


def split_player_directory(entries: DataFrame, week: Column | str | int) -> dict[str, DataFrame]:
    """Split directory entries ``(sleeper_id, value)`` into ``info`` and ``metadata`` frames.

    ``info`` holds every field but metadata, with ``fantasy_positions``
    joined by ', '; ``metadata`` holds the folded metadata map.  Both carry
    ``sleeper_id`` and ``week``; an entry without metadata gives a
    key-only metadata row.
    """
    w = week if isinstance(week, Column) else F.lit(str(week))
    fields = F.from_json("value", "map<string,string>")
    positions = F.from_json(F.element_at(fields, F.lit("fantasy_positions")), "array<string>")
    parsed = entries.select(
        "sleeper_id",
        w.cast("string").alias("week"),
        fields.alias("_f"),
        F.when(positions.isNotNull(), F.array_join(positions, ", ")).otherwise(
            F.element_at(fields, F.lit("fantasy_positions"))
        ).alias("_pos"),
        F.from_json(F.element_at(fields, F.lit("metadata")), "map<string,string>").alias("_meta"),
    )
    info_map = F.map_concat(
        F.map_filter("_f", lambda k, v: ~k.isin("metadata", "fantasy_positions", "sleeper_id", "week")),
        F.create_map(F.lit("fantasy_positions"), F.col("_pos")),
    )
    info = parsed.select("sleeper_id", "week", info_map.alias("fields"))
    metadata = parsed.select(
        "sleeper_id", "week", fold_prefixed_keys(_keyed(F.col("_meta"), "sleeper_id", F.col("sleeper_id"), F.col("week"))).alias("metadata")
    )
    return {"info": info, "metadata": metadata}


def widen_records(df: DataFrame, json_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """One column per field found in any row's JSON object in ``json_col``; fields named like a kept column are left out.

    The schema is merged over all rows by a distributed aggregate
    (``schema_of_variant_agg``); only the schema text reaches the driver.
    """
    merged = df.select(F.schema_of_variant_agg(F.parse_json(F.col(json_col)))).first()[0]
    # The merged variant schema names objects OBJECT<...>; as a DDL type
    # that is STRUCT<...>.
    schema = merged.replace("OBJECT<", "STRUCT<")
    parsed = F.from_json(F.col(json_col), schema)
    wide = df.select(*keep, parsed.alias("_w"))
    fields = [F.col("_w").getField(f).alias(f) for f in wide.schema["_w"].dataType.names if f not in keep]
    return wide.select(*keep, *fields)


def widen_map(df: DataFrame, map_col: str, keep: Sequence[str] = ()) -> DataFrame:
    """Widen a map column into one column per key seen in any row (keys named like a kept column are left out)."""
    m = F.col(map_col)
    if keep:
        m = F.map_filter(m, lambda k, v: ~k.isin(*keep))
    return widen_records(df.select(*keep, F.to_json(m).alias("_json")), "_json", keep)


_NUMERIC_RANK = [T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType]


def _common_type(types: list[T.DataType]) -> T.DataType:
    distinct = {t.simpleString(): t for t in types}
    if len(distinct) == 1:
        return types[0]
    ranks = []
    for t in distinct.values():
        kinds = [i for i, k in enumerate(_NUMERIC_RANK) if isinstance(t, k)]
        if not kinds:
            if isinstance(t, T.DecimalType):
                kinds = [_NUMERIC_RANK.index(T.DoubleType)]
            else:
                return T.StringType()
        ranks.append(kinds[0])
    return _NUMERIC_RANK[max(ranks)]()


def union_relaxed(frames: Sequence[DataFrame]) -> DataFrame:
    """Union frames by column name, NULL for absent columns, types widened to a common one.

    Numbers widen to the widest numeric type among them; any other mix of
    types becomes text.
    """
    types: dict[str, list[T.DataType]] = {}
    for f in frames:
        for field in f.schema.fields:
            types.setdefault(field.name, []).append(field.dataType)
    target = {name: _common_type(ts) for name, ts in types.items()}
    out = None
    for f in frames:
        cast = f.select(*[F.col(c).cast(target[c]).alias(c) for c in f.columns])
        out = cast if out is None else out.unionByName(cast, allowMissingColumns=True)
    return out.select(*[F.col(c).cast(target[c]).alias(c) for c in target])


# What identifies a row of each feed table within its season and week.
FEED_KEYS = {
    "projection_info": ["player_id", "season_type", "category", "company"],
    "projection_player": ["player_id", "fantasy_positions"],
    "projection_metadata": ["player_id"],
    "projection_stats": ["player_id"],
    "directory_info": ["sleeper_id"],
    "directory_metadata": ["sleeper_id"],
}


def load_player_feed(
    spark: SparkSession,
    projections_path: str,
    directory_path: str,
    folder: str,
    as_of: Column,
    multi_line: bool = True,
) -> dict[str, DataFrame]:
    """Whole player feed load at load time ``as_of`` (a timestamp literal).

    Resolves the season and week of ``as_of`` (by the America/Denver date,
    Tuesdays counted), archives both landed feeds raw, writes the six flat
    tables (projection info, player, metadata, stats; directory info and
    metadata) and removes repeated snapshots from each, refreshing only
    the weeks this load touched.  A snapshot is repeated if it equals the one
    before it of the same record, so a value that comes back counts as a
    change and the newest row is always current.  Every table has a season
    and a week: the record's own, or those of ``as_of`` where it has none.
    Sparse objects are widened to one column per key found in any row.
    Returns the current version of each table.
    """
    from leaguelens.sources import versions
    from leaguelens.sources.calendar import local_date, poll_week, season_of

    run_week = poll_week(local_date(as_of), include_tuesday=True).cast("string")
    run_season = season_of(local_date(as_of)).cast("string")
    for name, path in (("projections", projections_path), ("directory", directory_path)):
        spark.read.text(path).select("value", as_of.cast("timestamp_ntz").alias("inserted_timestamp")).write.mode(
            "append"
        ).parquet(f"{folder}/raw/{name}")
    records = read_json_records(spark, projections_path, multi_line=multi_line).withColumns(
        {"season": F.coalesce(blank_null("season"), run_season), "week": F.coalesce(blank_null("week"), run_week)}
    )
    proj = split_projections(records, carry=["season"])
    entries = split_player_directory(read_json_keyed(spark, directory_path), run_week)
    directory = {name: df.withColumn("season", run_season) for name, df in entries.items()}
    tables = {
        "projection_info": proj["info"],
        "projection_player": proj["player"],
        "projection_metadata": widen_map(proj["metadata"], "metadata", ["player_id", "season", "week"]),
        "projection_stats": widen_map(proj["stats"], "stats", ["player_id", "season", "week"]),
        "directory_info": widen_map(directory["info"], "fields", ["sleeper_id", "season", "week"]),
        "directory_metadata": widen_map(directory["metadata"], "metadata", ["sleeper_id", "season", "week"]),
    }
    load_id = versions.new_load_id()
    out = {}
    for name, df in tables.items():
        stamped = df.select(
            *[F.col(c).cast("string").alias(c) for c in df.columns],
            as_of.cast("timestamp_ntz").alias("inserted_timestamp"),
            F.concat_ws("w", "season", "week").alias("part"),
        )
        changes = partial(dedup_changes, keys=["part", "season", "week", *FEED_KEYS[name]])
        out[name] = versions.refresh(
            spark, stamped, f"{folder}/snapshots/{name}", f"{folder}/current/{name}", "part", load_id, dedup=changes
        )
    return out
