WITH reduced AS (
  SELECT CAST(nullif(trim(week), '') AS INTEGER) AS week, team_key, player_key, selected_position,
         max(inserted_timestamp) AS ts
  FROM rosters
  GROUP BY 1, 2, 3, 4
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY week, team_key, selected_position ORDER BY ts DESC, player_key NULLS FIRST) AS rn
  FROM reduced
),
kept AS (
  SELECT * FROM ranked
  WHERE rn <= CASE WHEN selected_position IN ('QB', 'TE', 'IR', 'DEF') THEN 1
                   WHEN selected_position IN ('RB', 'WR', 'W/R/T') THEN 2
                   WHEN selected_position = 'BN' THEN 6 END
),
pts AS {{player_week_points}}
SELECT array_to_string(string_split(k.team_key, '.')[1:3], '.') AS league_id, k.week, k.team_key,
       CAST(nullif(trim(string_split(k.team_key, '.')[-1]), '') AS INTEGER) AS roster_id, k.player_key,
       k.selected_position,
       CASE WHEN k.selected_position IN ('BN', 'IR') THEN NULL ELSE k.player_key END AS starter_key,
       pts.fantasy_points AS total_points
FROM kept k
LEFT JOIN pts ON pts.league_key = array_to_string(string_split(k.team_key, '.')[1:3], '.')
             AND pts.week = k.week AND pts.player_key = k.player_key
