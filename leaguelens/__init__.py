"""League analytics on Spark.

Fantasy-football league snapshots land as append-only tables of text
columns stamped with ``inserted_timestamp``.  This package resolves the
latest state of every record and derives standings, scoring, lineups,
streaks, transactions, drafts and playoff brackets for any number of
leagues and seasons in one Spark job, as flat tables or nested documents.

Every public function takes and returns DataFrames (or Columns) and leaves
physical planning to Catalyst and adaptive query execution.
"""

from leaguelens.tables import SNAPSHOT_TABLES, load_tables, read_table

__all__ = ["SNAPSHOT_TABLES", "load_tables", "read_table"]
