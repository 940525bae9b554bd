"""SQL functions that return tables: one league's games and standings, with parameters.

SQL users call them like tables, ``SELECT * FROM league_standings('423.l.1', 3)``.  The league's name reaches the scan
of ``matchups``, so a call reads one league's rows, not the standings of all.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from leaguelens.plans.standings import game_sides, latest_matchups
from leaguelens.tables import Tables

LEAGUE_GAMES = """
CREATE OR REPLACE TEMPORARY FUNCTION league_games(league STRING)
RETURNS TABLE (week INT, team_key STRING, opponent_key STRING, points_for DECIMAL(8, 2), points_against DECIMAL(8, 2), won BOOLEAN)
RETURN
    SELECT week, team_key, opponent_key, points_for, points_against, winner_team_key = team_key
    FROM latest_games
    WHERE startswith(team_1_key, league || '.t.')
"""

LEAGUE_STANDINGS = """
CREATE OR REPLACE TEMPORARY FUNCTION league_standings(league STRING, top INT DEFAULT 5)
RETURNS TABLE (week INT, team_key STRING, week_wins INT, total_wins BIGINT, total_points DECIMAL(18, 2), overall_rank INT)
RETURN
    WITH scored AS (
        SELECT *, rank() OVER (PARTITION BY week ORDER BY points_for DESC NULLS FIRST) AS points_rank, top AS winners
        FROM league_games(league)
    ), counted AS (
        SELECT *, int(won) + int(points_rank <= winners) AS week_wins FROM scored
    ), summed AS (
        SELECT *, sum(week_wins) OVER so_far AS total_wins, sum(points_for) OVER so_far AS total_points
        FROM counted
        WINDOW so_far AS (PARTITION BY team_key ORDER BY week ROWS UNBOUNDED PRECEDING)
    ), ranked AS (
        SELECT *,
            rank() OVER (PARTITION BY week ORDER BY total_wins DESC NULLS FIRST) AS wins_rank,
            rank() OVER (PARTITION BY week ORDER BY total_points DESC NULLS FIRST) AS points_rank_so_far
        FROM summed
    )
    SELECT week, team_key, week_wins, total_wins, total_points,
        rank() OVER (PARTITION BY week ORDER BY wins_rank, points_rank_so_far)
    FROM ranked
"""


def register_functions(spark: SparkSession, t: Tables) -> list[str]:
    """Register the functions, and the view ``latest_games`` that they read, in the session; return the functions' names.

    ``league_games(league)`` gives each game from both sides.  ``league_standings(league, top)`` counts a win for the
    better side and one for each of the ``top`` scores of a week, so a league can be ranked by its own number.
    """
    game_sides(latest_matchups(t), "team_1_key").createOrReplaceTempView("latest_games")
    for statement in (LEAGUE_GAMES, LEAGUE_STANDINGS):
        spark.sql(statement)
    return ["league_games", "league_standings"]
