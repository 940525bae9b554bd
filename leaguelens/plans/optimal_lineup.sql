WITH e AS {{weekly_lineup}},
players AS (
  SELECT league_id, week, team_key, roster_id, player_key, max(total_points) AS points
  FROM e
  WHERE selected_position IS DISTINCT FROM 'IR'
  GROUP BY 1, 2, 3, 4, 5
),
pos AS (
  SELECT CAST(nullif(trim(week), '') AS INTEGER) AS week, team_key, player_key, primary_position FROM (
    SELECT *, row_number() OVER (PARTITION BY week, team_key, player_key
                                 ORDER BY inserted_timestamp DESC, primary_position NULLS FIRST) AS rn
    FROM rosters
  ) WHERE rn = 1
),
ranked AS (
  SELECT p.*, q.primary_position,
         row_number() OVER (PARTITION BY p.league_id, p.week, p.team_key, p.roster_id, q.primary_position
                            ORDER BY p.points DESC NULLS LAST, p.player_key NULLS FIRST)
           <= CASE q.primary_position WHEN 'QB' THEN 1 WHEN 'RB' THEN 2 WHEN 'WR' THEN 2 WHEN 'TE' THEN 1
                                      WHEN 'DEF' THEN 1 ELSE 0 END AS fixed
  FROM players p
  LEFT JOIN pos q ON q.week = p.week AND q.team_key = p.team_key AND q.player_key = p.player_key
),
flex AS (
  SELECT *,
         NOT fixed AND primary_position IN ('RB', 'WR', 'TE') AS cand,
         row_number() OVER (PARTITION BY league_id, week, team_key, roster_id
                            ORDER BY CASE WHEN NOT fixed AND primary_position IN ('RB', 'WR', 'TE') THEN 0 ELSE 1 END,
                                     points DESC NULLS LAST, player_key NULLS FIRST) AS frn
  FROM ranked
),
optimal AS (
  SELECT league_id, week, team_key, roster_id,
         coalesce(sum(points) FILTER (WHERE points > 0 AND (fixed OR (cand AND frn <= 2))), 0) AS optimal_points
  FROM flex
  GROUP BY 1, 2, 3, 4
),
started AS (
  SELECT league_id, week, team_key, roster_id,
         CAST(coalesce(sum(total_points) FILTER (WHERE starter_key IS NOT NULL), 0) AS DECIMAL(18, 2)) AS started_points
  FROM e
  GROUP BY 1, 2, 3, 4
)
SELECT s.league_id, s.week, s.team_key, s.roster_id,
       CAST(coalesce(o.optimal_points, 0) AS DECIMAL(18, 2)) AS optimal_points,
       s.started_points,
       CAST(coalesce(o.optimal_points, 0) - s.started_points AS DECIMAL(18, 2)) AS points_left
FROM started s
LEFT JOIN optimal o
  ON o.league_id = s.league_id AND o.week IS NOT DISTINCT FROM s.week AND o.team_key = s.team_key
 AND o.roster_id IS NOT DISTINCT FROM s.roster_id
