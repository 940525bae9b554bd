WITH games AS (
  SELECT league_key, CAST(trim(week) AS INTEGER) AS week, team_1_key, team_2_key,
         CAST(trim(team_1_points) AS DECIMAL(8, 2)) AS p1, CAST(trim(team_2_points) AS DECIMAL(8, 2)) AS p2
  FROM (
    SELECT *, row_number() OVER (PARTITION BY week, team_1_key, team_2_key
                                 ORDER BY inserted_timestamp DESC, league_key NULLS FIRST, status NULLS FIRST,
                                          team_1_points NULLS FIRST, team_2_points NULLS FIRST) AS rn
    FROM matchups
  )
  WHERE rn = 1 AND status = 'postevent' AND trim(team_1_points) <> '' AND trim(team_2_points) <> ''
),
sides AS (
  SELECT c.chain_root, s.*
  FROM (
    SELECT league_key, week, team_1_key AS team_key, team_2_key AS opponent_key, p1 AS p, p2 AS q FROM games
    UNION ALL
    SELECT league_key, week, team_2_key, team_1_key, p2, p1 FROM games
  ) AS s
  JOIN {{league_season_chain}} AS c ON c.league_key = s.league_key
),
-- games a team has not won before each of its games: equal within a run of wins
runs AS (
  SELECT *, count(*) FILTER (p <= q) OVER (PARTITION BY team_key ORDER BY week) AS run FROM sides
),
candidates AS (
  SELECT chain_root, 'highest_score' AS record, league_key, team_key, opponent_key, week, p AS value, p AS merit FROM sides
  UNION ALL SELECT chain_root, 'lowest_score', league_key, team_key, opponent_key, week, p, -p FROM sides
  UNION ALL SELECT chain_root, 'widest_win', league_key, team_key, opponent_key, week, p - q, p - q FROM sides WHERE p > q
  UNION ALL SELECT chain_root, 'closest_win', league_key, team_key, opponent_key, week, p - q, q - p FROM sides WHERE p > q
  UNION ALL SELECT chain_root, 'highest_losing_score', league_key, team_key, opponent_key, week, p, p FROM sides WHERE p < q
  UNION ALL SELECT chain_root, 'longest_win_run', league_key, team_key, NULL, max(week), count(*), count(*)
            FROM runs WHERE p > q GROUP BY chain_root, league_key, team_key, run
)
SELECT chain_root, record, league_key, team_key, opponent_key, week, CAST(value AS DECIMAL(8, 2)) AS value
FROM candidates
QUALIFY merit = max(merit) OVER (PARTITION BY chain_root, record)
