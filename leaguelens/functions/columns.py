"""Scalar column expressions.

All are native Spark expressions, so they stay inside whole-stage codegen.
Snapshot text treats NULL and '' alike as "blank"; numeric casts first turn
blank (after trimming) into NULL so that ANSI casts only fail on genuinely
malformed text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_blank(c: str | Column) -> Column:
    """True when the value is NULL or empty."""
    c = _c(c)
    return c.isNull() | (c == F.lit(""))


def blank_null(c: str | Column) -> Column:
    """The text itself, or NULL when it is blank."""
    c = _c(c)
    return F.when(c != F.lit(""), c)


def _trimmed(c: str | Column) -> Column:
    t = F.trim(_c(c))
    return F.when(t != F.lit(""), t)


def to_int(c: str | Column) -> Column:
    return _trimmed(c).cast("int")


def to_long(c: str | Column) -> Column:
    return _trimmed(c).cast("bigint")


def to_decimal(c: str | Column, precision: int = 8, scale: int = 2) -> Column:
    """Exact decimal from text; blank gives NULL.

    The value is read at a wide scale first and rounded half away from zero
    to the target scale, so '2.5' at scale 0 gives 3.
    """
    wide = _trimmed(c).cast("decimal(38,10)")
    return F.round(wide, scale).cast(f"decimal({precision},{scale})")


def first_non_blank(*cols: str | Column) -> Column:
    """The first non-blank value of the columns, else NULL."""
    return F.coalesce(*[blank_null(c) for c in cols])


def parse_key_part(c: str | Column, part: int) -> Column:
    """One dot-separated part of a key (1-based); a missing part gives ''."""
    return F.split_part(_c(c), F.lit("."), F.lit(part))


def league_of(c: str | Column) -> Column:
    """League key of a team or transaction key: its first three dot-parts."""
    return F.substring_index(_c(c), ".", 3)


def team_number(c: str | Column) -> Column:
    """Team number of a team key (its last dot-part) as int; blank gives NULL."""
    return to_int(F.substring_index(_c(c), ".", -1))


def build_season_link(c: str | Column) -> Column:
    """A season link such as '414_1000' as the league key '414.l.1000'; blank gives NULL."""
    return F.replace(blank_null(c), F.lit("_"), F.lit(".l."))


def slugify(c: str | Column) -> Column:
    """Lower-case, then turn every character outside a-z, 0-9 and _ into _."""
    return F.regexp_replace(F.lower(_c(c)), r"[^a-z0-9_]", "_")


def split_list(c: str | Column, sep: str = ",") -> Column:
    """Delimited text to an array, untrimmed; blank gives an empty array."""
    c = _c(c)
    return F.when(is_blank(c), F.array().cast("array<string>")).otherwise(
        F.split(c, F.lit(sep), -1)
    )


def clean_array(*cols: str | Column) -> Column:
    """Pack values into an array without NULLs, blanks and repeats, sorted."""
    arr = F.array(*[blank_null(c) for c in cols])
    return F.array_sort(F.array_distinct(F.array_compact(arr)))


def split_cents(c: str | Column) -> tuple[Column, Column]:
    """Whole part and hundredths of a decimal amount; both carry its sign (-1.25 gives -1 and -25)."""
    cents = F.round(_c(c) * 100, 0).cast("bigint")
    return (cents.cast("decimal(38,0)") / 100).cast("bigint"), (cents % 100).cast("int")


def epoch_to_date(c: str | Column, tz: str = "UTC") -> Column:
    """Epoch seconds as text to a calendar date in the given zone."""
    ts = F.timestamp_seconds(to_long(c))
    return F.to_date(F.from_utc_timestamp(ts, tz))


def classify(rules, default=None) -> Column:
    """The value of the first rule whose condition holds, else ``default`` (NULL when None).

    ``rules`` is a sequence of (condition, value) pairs, tried in order.
    """
    expr = None
    for cond, value in rules:
        v = value if isinstance(value, Column) else F.lit(value)
        expr = F.when(cond, v) if expr is None else expr.when(cond, v)
    if default is not None:
        expr = expr.otherwise(default if isinstance(default, Column) else F.lit(default))
    return expr
