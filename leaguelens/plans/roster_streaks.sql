WITH wr AS {{weekly_rankings}},
res AS (
  SELECT league_key, team_key, week, CASE WHEN winner_team_key = team_key THEN 'W' ELSE 'L' END AS result FROM wr
),
flagged AS (
  SELECT *, CASE WHEN lag(result) OVER (PARTITION BY league_key, team_key ORDER BY week) IS NOT DISTINCT FROM result
                 THEN 0 ELSE 1 END AS chg
  FROM res
),
runs AS (
  SELECT *, sum(chg) OVER (PARTITION BY league_key, team_key ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
  FROM flagged
)
SELECT team_key, week,
       string_agg(result, '') OVER (PARTITION BY league_key, team_key ORDER BY week
                                    ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record,
       CAST(row_number() OVER (PARTITION BY league_key, team_key, run_id ORDER BY week) AS VARCHAR) || result AS streak
FROM runs
