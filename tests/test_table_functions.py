"""Table functions give what the views give for one league, and read only that league."""

from leaguelens.plans.standings import weekly_rankings
from leaguelens.plans.table_functions import register_functions
from leaguelens.rules import LeagueRules
from leaguelens.tables import load_tables


def test_league_functions(spark, sf_small):
    t = load_tables(spark, sf_small)
    assert register_functions(spark, t) == ["league_games", "league_standings"]
    all_rows = weekly_rankings(t, LeagueRules(top_n=3)).collect()
    league = min(r.league_key for r in all_rows if r.league_key)
    want = sorted(
        (r.week, r.team_key, r.week_wins, r.running_total_wins, r.running_points_for, r.overall_rank)
        for r in all_rows
        if r.league_key == league
    )
    standings = spark.sql(f"SELECT * FROM league_standings('{league}', 3)")
    assert sorted(map(tuple, standings.collect())) == want and want
    games = spark.sql(f"SELECT * FROM league_games('{league}')")
    assert games.count() == len(want)
    for df in (standings, games):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert f"StringStartsWith(team_1_key,{league}.t.)" in plan
    assert spark.sql("SELECT * FROM league_standings('no such league')").count() == 0
