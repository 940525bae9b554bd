WITH points AS (
  SELECT *, max(week) OVER (PARTITION BY league_key) AS last_week FROM {{player_week_points}}
),
rostered AS (
  SELECT array_to_string(string_split(team_key, '.')[1:3], '.') AS league_key, player_key
  FROM rosters AS r
  WHERE inserted_timestamp = (SELECT max(inserted_timestamp) FROM rosters AS n WHERE n.team_key = r.team_key)
),
free AS (
  SELECT league_key, player_key, CAST(sum(fantasy_points) AS DECIMAL(18, 2)) AS season_points, count(fantasy_points) AS weeks_scored,
         CAST(sum(fantasy_points) FILTER (week >= last_week - 2) AS DECIMAL(18, 2)) AS recent_points
  FROM points AS p
  WHERE NOT EXISTS (SELECT 1 FROM rostered AS r WHERE r.league_key = p.league_key AND r.player_key = p.player_key)
  GROUP BY league_key, player_key
),
names AS (
  SELECT league_key, player_key, full_name FROM players
  QUALIFY row_number() OVER (PARTITION BY league_key, player_key ORDER BY inserted_timestamp DESC, full_name NULLS FIRST) = 1
)
SELECT f.league_key, f.player_key, n.full_name, d.position, f.season_points, f.weeks_scored, f.recent_points,
       rank() OVER (PARTITION BY f.league_key, d.position ORDER BY f.season_points DESC NULLS LAST) AS position_rank
FROM free AS f
LEFT JOIN names AS n ON n.league_key = f.league_key AND n.player_key = f.player_key
LEFT JOIN {{player_data}} AS d ON d.player_id = f.player_key
