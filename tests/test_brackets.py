"""Playoff seeding, round numbering and box scores for a made-up ten-team league."""

from __future__ import annotations

from builders import MATCHUP_COLS, load, team, teams_frame, text_frame
from leaguelens.plans.brackets import postseason_round_one, postseason_round_two, winners_bracket
from leaguelens.plans.lineups import matchup_team_box, season_schedule
from leaguelens.tables import Tables

L = "423.l.10"
LEAGUE_COLS = ["league_key", "game_code", "draft_status", "name", "league_update_timestamp", "num_teams", "season",
               "renew", "renewed", "start_week", "start_date", "end_week", "end_date", "current_week", "logo_url",
               "is_finished"]
SETTINGS_COLS = ["league_key", "draft_time", "draft_pick_time", "num_playoff_teams", "num_playoff_consolation_teams",
                 "playoff_start_week"]


def round_robin(week: int) -> list[tuple[int, int]]:
    """Five games of ten teams for a week, by the circle method."""
    r = (week - 1) % 9
    games = [(10, r + 1)]
    for g in range(1, 5):
        games.append(((r + g) % 9 + 1, (r - g + 9) % 9 + 1))
    return games


def points(week: int, n: int) -> str:
    if week == 16 and n == 10:
        return "90.00"
    if week == 16 and n == 7:
        return "100.00"
    return f"{100 + n}.00"


def league(spark) -> Tables:
    rows = []
    for w in range(1, 17):
        for a, b in round_robin(w):
            rows.append((str(w), team(L, a), team(L, b), L, points(w, a), points(w, b), "", load(w)))
    def empty(cols):
        return text_frame(spark, cols, [])

    return Tables.of(
        spark,
        matchups=text_frame(spark, MATCHUP_COLS, rows),
        teams=teams_frame(spark, L, 10, range(1, 17), load(0)),
        leagues=text_frame(spark, LEAGUE_COLS, [(L, "nfl", "postdraft", "Made Up League", "1690000000", "10", "2023",
                                                 "", "", "1", "2023-09-07", "17", "2024-01-08", "16", "", "0", load(0))]),
        settings=text_frame(spark, SETTINGS_COLS, [(L, "1693000000", "60", "6", "4", "16", load(0))]),
        rosters=empty(["week", "team_key", "player_key", "selected_position"]),
        player_stats=empty(["week", "player_key", "stat_id", "league_key", "stat_value", "total_points"]),
        stat_modifiers=empty(["league_key", "stat_id", "value"]),
        stat_categories=empty(["stat_id", "game_key", "league_key", "display_name"]),
        players=empty(["player_key", "league_key", "full_name"]),
    )


def test_round_one_and_two(spark):
    t = league(spark)
    sched = season_schedule(t)
    regular = sorted(r.matchup_id for r in sched.where("playoff_id IS NULL").collect())
    assert regular == list(range(1, 76))
    r1 = {r.playoff_id: r for r in postseason_round_one(t, sched).collect()}
    assert sorted(r.m for r in r1.values()) == list(range(76, 82))
    # Seeds follow team numbers (team 10 is seed 1); seed 4 (team 7) upsets seed 1.
    assert (r1[1].t1, r1[1].t2, r1[1].w, r1[1].l) == (10, 7, 7, 10)
    assert (r1[3].t1, r1[3].t2, r1[3].w, r1[3].bracket_type) == (6, None, None, "consolation")
    r2 = {r.m: r for r in postseason_round_two(t, postseason_round_one(t, sched)).collect()}
    assert sorted(r2) == list(range(82, 87))
    assert (r2[82].t1, r2[82].t1_from, r2[82].p) == (7, {"w": 76}, 1)
    assert (r2[83].t1, r2[83].t1_from, r2[83].p) == (10, {"l": 76}, 3)
    assert (r2[84].t1, r2[84].t1_from, r2[84].bracket_type) == (6, {"b": 78}, "consolation")
    wb = winners_bracket(t).first()
    assert [g.m for g in wb.bracket] == [76, 77, 82, 83]


def test_box_scores_cover_byes_and_empty_lineups(spark):
    t = league(spark)
    box = matchup_team_box(t)
    week16 = {r.roster_id: r for r in box.where("week = 16").collect()}
    assert sorted(week16) == list(range(1, 11))
    assert week16[6].players == [] and week16[6].player_points == {"": None}
    assert box.count() == 75 * 2 + 10
