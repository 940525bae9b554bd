"""Nesting child rows under their parent as ordered arrays and maps.

Groups gathered here are always bounded by the product's grain (a team's
lineup, a league's games of one week, a league's teams), never by the
size of the data, so one group never outgrows one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def _by_order(a: Column, b: Column) -> Column:
    # Compares only the ordering struct: documents may hold maps, which are
    # not orderable, so a plain sort_array over them would be rejected.
    return F.when(a["o"] < b["o"], -1).when(a["o"] > b["o"], 1).otherwise(0)


def sorted_entries(order: Sequence[Column], doc: Column) -> Column:
    """Aggregate: ``doc`` of every row of the group, sorted by ``order``."""
    entry = F.struct(F.struct(*order).alias("o"), doc.alias("d"))
    return F.transform(F.array_sort(F.collect_list(entry), _by_order), lambda e: e["d"])


def sort_docs(arr: Column, order_fields: Sequence[str]) -> Column:
    """Sort an array of structs by some of its fields (works when the structs hold maps)."""
    keyed = F.transform(arr, lambda e: F.struct(F.struct(*[e[f] for f in order_fields]).alias("o"), e.alias("d")))
    return F.transform(F.array_sort(keyed, _by_order), lambda e: e["d"])


def map_sorted(entries: Column, key_field: str = "key", value_field: str = "value") -> Column:
    """Map from an array of (key, value) structs, NULL keys skipped, keys sorted.

    A key given more than once keeps its greatest value, so the map can
    never fail on a duplicate key.
    """
    keys = F.array_sort(
        F.array_distinct(F.filter(F.transform(entries, lambda e: e[key_field]), lambda k: k.isNotNull()))
    )
    pairs = F.transform(
        keys,
        lambda k: F.struct(
            k.alias("key"),
            F.array_max(F.transform(F.filter(entries, lambda e: e[key_field] == k), lambda e: e[value_field])).alias(
                "value"
            ),
        ),
    )
    return F.map_from_entries(pairs)
