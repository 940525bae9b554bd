WITH e AS {{weekly_lineup}},
w AS (
  SELECT league_id, week, team_key, roster_id, min(total_points) AS weakest
  FROM e
  WHERE starter_key IS NOT NULL
  GROUP BY 1, 2, 3, 4
)
SELECT e.league_id, e.week, e.team_key, e.roster_id,
       CAST(coalesce(sum(e.total_points) FILTER (WHERE e.starter_key IS NOT NULL), 0) AS DECIMAL(18, 2)) AS starter_points,
       CAST(coalesce(sum(e.total_points) FILTER (WHERE e.selected_position = 'BN'), 0) AS DECIMAL(18, 2)) AS bench_points,
       max(w.weakest) AS weakest_starter_points,
       CAST(count(*) FILTER (WHERE e.selected_position = 'BN' AND e.total_points > w.weakest) AS INTEGER) AS bench_better
FROM e
LEFT JOIN w ON w.league_id = e.league_id AND w.week IS NOT DISTINCT FROM e.week AND w.team_key = e.team_key
           AND w.roster_id IS NOT DISTINCT FROM e.roster_id
GROUP BY 1, 2, 3, 4
