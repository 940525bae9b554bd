"""Registry of the league snapshot tables and how to read them.

Every business column of a snapshot table is text; ``inserted_timestamp``
is the load time of the poll that produced the row.  A natural key is
stored again at every poll, so "latest" means greatest load time per key.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

TS = "inserted_timestamp"


@dataclass(frozen=True)
class SnapshotTable:
    name: str
    key: tuple[str, ...]


# Natural keys, widened with league or week where one batch holds many
# leagues or weeks (a key that omits them would merge different records).
SNAPSHOT_TABLES: dict[str, SnapshotTable] = {
    t.name: t
    for t in [
        SnapshotTable("leagues", ("league_key",)),
        SnapshotTable("settings", ("league_key",)),
        SnapshotTable("stat_categories", ("game_key", "league_key", "stat_id")),
        SnapshotTable("stat_modifiers", ("league_key", "stat_id")),
        SnapshotTable("teams", ("week", "team_key")),
        SnapshotTable("matchups", ("week", "team_1_key", "team_2_key")),
        SnapshotTable("rosters", ("week", "team_key", "player_key")),
        SnapshotTable("players", ("league_key", "player_key")),
        SnapshotTable("player_pct_owned", ("league_key", "player_key", "week")),
        SnapshotTable("player_stats", ("week", "player_key", "stat_id", "league_key")),
        SnapshotTable("roster_moves", ("transaction_key",)),
        SnapshotTable("draft_results", ("league_key", "player_key")),
    ]
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one snapshot table stored as ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy bundle of snapshot DataFrames under one folder.

    Each table is read once per bundle, so views composed from the same
    bundle share scan nodes and Spark can reuse their exchanges.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._cache: dict[str, DataFrame] = {}
        self._made: dict[str, Callable[[], DataFrame]] = {}

    @classmethod
    def of(cls, spark: SparkSession, **frames: DataFrame) -> "Tables":
        """A bundle over given DataFrames instead of a folder (for streams and tests)."""
        t = cls(spark, "")
        t._cache.update(frames)
        return t

    def replaced(self, **frames: Callable[[], DataFrame]) -> "Tables":
        """This bundle with some tables made by the given functions, each when it is first read."""
        t = Tables(self.spark, self.root)
        t._cache.update({k: v for k, v in self._cache.items() if k not in frames})
        t._made.update({**self._made, **frames})
        return t

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SNAPSHOT_TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            made = self._made.get(name)
            self._cache[name] = made() if made else read_table(self.spark, self.root, name)
        return self._cache[name]

    def __getitem__(self, name: str) -> DataFrame:
        return getattr(self, name)


def load_tables(spark: SparkSession, root: str) -> Tables:
    return Tables(spark, root)
