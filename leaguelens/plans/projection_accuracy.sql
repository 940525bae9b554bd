WITH valid AS (
  SELECT feed, response_file, inserted_timestamp, CAST(payload AS JSON) AS body FROM feed_responses WHERE json_valid(payload)
),
projected AS (
  SELECT CAST(r ->> 'season' AS INTEGER) AS season, CAST(r ->> 'week' AS INTEGER) AS week, r ->> 'player_id' AS player_id,
         CAST(r -> 'stats' ->> 'pts_half_ppr' AS DOUBLE) AS points
  FROM (SELECT *, unnest(CAST(body AS JSON[])) AS r FROM valid WHERE feed = 'projections' AND json_type(body) = 'ARRAY')
  QUALIFY row_number() OVER (PARTITION BY season, week, player_id ORDER BY inserted_timestamp DESC, response_file DESC, points DESC NULLS LAST) = 1
),
directory AS (
  SELECT player_id, json_extract_string(body, '$."' || player_id || '".yahoo_id') AS number
  FROM (SELECT *, unnest(json_keys(body)) AS player_id FROM valid WHERE feed = 'directory' AND json_type(body) = 'OBJECT')
  QUALIFY row_number() OVER (PARTITION BY player_id ORDER BY inserted_timestamp DESC, response_file DESC) = 1
),
numbers AS (SELECT number, min(player_id) AS player_id FROM directory WHERE number <> '' GROUP BY number),
seasons AS (
  SELECT league_key, CAST(nullif(trim(season), '') AS INTEGER) AS season FROM leagues
  QUALIFY row_number() OVER (PARTITION BY league_key ORDER BY inserted_timestamp DESC, season NULLS FIRST) = 1
)
SELECT a.league_key, a.player_key, count(*) AS weeks, avg(p.points) AS mean_projected, avg(CAST(a.fantasy_points AS DOUBLE)) AS mean_actual,
       avg(abs(p.points - CAST(a.fantasy_points AS DOUBLE))) AS mean_absolute_error
FROM {{player_week_points}} AS a
JOIN seasons AS s ON s.league_key = a.league_key
JOIN numbers AS n ON a.player_key = split_part(a.league_key, '.', 1) || '.p.' || n.number
JOIN projected AS p ON p.player_id = n.player_id AND p.season = s.season AND p.week = a.week
WHERE p.points IS NOT NULL AND a.fantasy_points IS NOT NULL
GROUP BY a.league_key, a.player_key
