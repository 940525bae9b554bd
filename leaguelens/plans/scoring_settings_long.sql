WITH c AS (
  SELECT game, stat_id, display_name FROM (
    SELECT *, row_number() OVER (PARTITION BY game, stat_id ORDER BY inserted_timestamp DESC, display_name NULLS FIRST) AS rn
    FROM (SELECT *, coalesce(nullif(game_key, ''), split_part(league_key, '.', 1)) AS game FROM stat_categories)
  ) WHERE rn = 1
),
w AS (
  SELECT split_part(league_key, '.', 1) AS game_key, league_key, stat_id,
         coalesce(CAST(round(CAST(nullif(trim(value), '') AS DECIMAL(38, 10)), 2) AS DECIMAL(4, 2)), 0) AS stat_modifier
  FROM (
    SELECT *, row_number() OVER (PARTITION BY league_key, stat_id ORDER BY inserted_timestamp DESC, value NULLS FIRST) AS rn
    FROM stat_modifiers
  ) WHERE rn = 1
)
SELECT c.game AS game_key, w.league_key, c.stat_id,
       regexp_replace(lower(c.display_name), '[^a-z0-9_]', '_', 'g') AS display_name,
       CAST(coalesce(w.stat_modifier, 0) AS DECIMAL(4, 2)) AS stat_modifier
FROM c LEFT JOIN w ON w.game_key = c.game AND w.stat_id = c.stat_id
