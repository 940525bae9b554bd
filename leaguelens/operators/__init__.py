"""Relational building blocks the views are composed from."""

from leaguelens.operators.latest import latest_per_key, latest_rows
from leaguelens.operators.spread import fold, spread
from leaguelens.operators.windows import rank_desc, run_lengths, running_concat, running_sum

__all__ = [
    "fold",
    "latest_per_key",
    "latest_rows",
    "rank_desc",
    "run_lengths",
    "running_concat",
    "running_sum",
    "spread",
]
