"""Reference SQL for the views, as plain DuckDB-dialect text.

Each ``<name>.sql`` file beside a view's code states what the view
returns over the snapshot tables registered under their own names.  A
file may include another file's query as a common table expression by
writing ``{{other_name}}``.  Tests run these statements with an embedded
SQL engine and compare their rows with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _find(name: str) -> Path:
    for p in _HERE.rglob(f"{name}.sql"):
        return p
    raise KeyError(name)


def reference_sql(name: str) -> str:
    """The statement for ``name`` with its includes expanded."""
    text = _find(name).read_text()
    return _INCLUDE.sub(lambda m: "(" + reference_sql(m.group(1)) + ")", text).strip().rstrip(";")


def reference_names() -> list[str]:
    """Every view that has a reference statement."""
    return sorted(p.stem for p in _HERE.rglob("*.sql"))
