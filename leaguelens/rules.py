"""League rules that the views share.

These are the product's fixed settings: the weekly top-N cut, lineup slot
caps, the waiver budget, the ten-team playoff seeding and the named
scoring weights of the serving documents.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Lineup slots kept per (week, team, selected position), newest first.
# Positions without a cap (the kicker among them) are not kept.
SLOT_CAPS: dict[str, int] = {"QB": 1, "TE": 1, "IR": 1, "DEF": 1, "RB": 2, "WR": 2, "W/R/T": 2, "BN": 6}

# Positions that are not starters.
RESERVE_POSITIONS = ("BN", "IR")

# First playoff round of a ten-team league: playoff id, better seed,
# other seed (None = bye) and bracket.
ROUND_ONE_SEEDS = [
    (1, 1, 4, "winners"),
    (2, 2, 3, "winners"),
    (3, 5, None, "consolation"),
    (4, 6, None, "consolation"),
    (5, 7, 10, "losers"),
    (6, 8, 9, "losers"),
]

# Second round: offset after the last first-round game, bracket, the two
# feeders as (first-round playoff id, 'w'inner / 'l'oser / 'b'ye team) and
# the place the game decides.
ROUND_TWO_GAMES = [
    (1, "winners", (1, "w"), (2, "w"), 1),
    (2, "winners", (1, "l"), (2, "l"), 3),
    (3, "consolation", (3, "b"), (4, "b"), 5),
    (4, "losers", (5, "w"), (6, "w"), 7),
    (5, "losers", (5, "l"), (6, "l"), 9),
]

# Serving weight name -> slug of the stat whose weight it carries.
SCORING_WEIGHTS: dict[str, str] = {
    "rush_2pt": "2_pt",
    "pass_2pt": "2_pt",
    "rec_2pt": "2_pt",
    "blk_kick": "blk_kick",
    "fgmiss": "fg_miss",
    "fgm_yds": "fg_yds",
    "fgm_0_19": "fgm_0_19",
    "fgm_20_29": "fgm_20_29",
    "fgm_30_39": "fgm_30_39",
    "fgm_40_49": "fgm_40_49",
    "fgm_50p": "fgm_50_",
    "fum": "fum",
    "ff": "fum_force",
    "def_st_ff": "fum_force",
    "st_ff": "fum_force",
    "fum_lost": "fum_lost",
    "st_fum_rec": "fum_rec",
    "def_st_fum_rec": "fum_rec",
    "fum_rec": "fum_rec",
    "fum_rec_td": "fum_ret_td",
    "pass_int": "int",
    "int": "int",
    "pass_td": "pass_td",
    "pass_yd": "pass_yds",
    "xpm": "pat_made",
    "xpmiss": "pat_miss",
    "pts_allow_0": "pts_allow_0",
    "pts_allow_14_20": "pts_allow_14_20",
    "pts_allow_1_6": "pts_allow_1_6",
    "pts_allow_21_27": "pts_allow_21_27",
    "pts_allow_28_34": "pts_allow_28_34",
    "pts_allow_35p": "pts_allow_35_",
    "pts_allow_7_13": "pts_allow_7_13",
    "rec": "rec",
    "rec_td": "rec_td",
    "rec_yd": "rec_yds",
    "rush_td": "rush_td",
    "rush_yd": "rush_yds",
    "sack": "sack",
    "safe": "safe",
    "def_st_td": "td",
    "def_td": "td",
}


@dataclass(frozen=True)
class LeagueRules:
    top_n: int = 5
    slot_caps: dict[str, int] = field(default_factory=lambda: dict(SLOT_CAPS))
    waiver_budget: int = 100
    draft_rounds: int = 15


DEFAULT_RULES = LeagueRules()
