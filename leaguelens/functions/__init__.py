"""Column expressions shared by the views: keys, blanks, numbers, dates, arrays."""

from leaguelens.functions.columns import (
    blank_null,
    build_season_link,
    classify,
    clean_array,
    epoch_to_date,
    first_non_blank,
    is_blank,
    league_of,
    parse_key_part,
    slugify,
    split_cents,
    split_list,
    team_number,
    to_decimal,
    to_int,
    to_long,
)

__all__ = [
    "blank_null",
    "build_season_link",
    "classify",
    "clean_array",
    "epoch_to_date",
    "first_non_blank",
    "is_blank",
    "league_of",
    "parse_key_part",
    "slugify",
    "split_cents",
    "split_list",
    "team_number",
    "to_decimal",
    "to_int",
    "to_long",
]
