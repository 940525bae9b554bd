"""Random leagues: standings invariants and insensitivity to stale snapshots."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from builders import MATCHUP_COLS, team, teams_frame, text_frame
from leaguelens.plans.standings import roster_streaks, weekly_rankings
from leaguelens.tables import Tables

L = "423.l.77"
T0 = dt.datetime(2023, 9, 10)

scores = st.one_of(st.none(), st.integers(min_value=0, max_value=20_000))


@st.composite
def season(draw):
    """Four made-up teams, two games a week, random scores, ties, blanks and declared winners."""
    weeks = draw(st.integers(min_value=1, max_value=4))
    rows = []
    for w in range(1, weeks + 1):
        order = draw(st.permutations([1, 2, 3, 4]))
        for a, b in ((order[0], order[1]), (order[2], order[3])):
            pa, pb = draw(scores), draw(scores)
            declared = draw(st.sampled_from(["", None, "a", "b"]))
            winner = {"a": team(L, a), "b": team(L, b)}.get(declared, declared)
            rows.append((str(w), team(L, a), team(L, b), L,
                         None if pa is None else f"{pa / 100:.2f}", None if pb is None else f"{pb / 100:.2f}",
                         winner, T0 + dt.timedelta(days=7 * w)))
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=season())
def test_standings_invariants(spark, rows):
    m = text_frame(spark, MATCHUP_COLS, rows)
    weeks = max(int(r[0]) for r in rows)
    t = Tables.of(spark, matchups=m, teams=teams_frame(spark, L, 4, range(1, weeks + 1), T0))
    wr = weekly_rankings(t).collect()
    by_team = {}
    for r in wr:
        assert r.week_wins + r.week_losses == 2
        assert 1 <= r.overall_rank <= 4 and 1 <= r.points_rank <= 4
        by_team.setdefault(r.team_key, []).append(r)
    for team_rows in by_team.values():
        team_rows.sort(key=lambda r: r.week)
        total = 0
        for r in team_rows:
            total += r.week_wins
            assert r.running_total_wins == total
            assert r.running_total_wins + r.running_total_losses == 2 * r.week
    streaks = {(r.team_key, r.week): r for r in roster_streaks(t).collect()}
    for r in wr:
        s = streaks[(r.team_key, r.week)]
        assert len(s.record) == r.week
        run = len(s.record) - len(s.record.rstrip(s.record[-1]))
        assert s.streak == f"{run}{s.record[-1]}"

    # Older polls with other values never change the standings.
    stale = [(w, a, b, lg, "0.01", "999.99", "", T0 - dt.timedelta(days=1)) for (w, a, b, lg, *_rest) in rows]
    t2 = Tables.of(spark, matchups=text_frame(spark, MATCHUP_COLS, rows + stale), teams=t.teams)
    assert sorted(weekly_rankings(t2).collect()) == sorted(wr)
