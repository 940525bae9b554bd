WITH RECURSIVE l AS (
  SELECT league_key, CAST(nullif(trim(season), '') AS INTEGER) AS season,
         replace(nullif(renew, ''), '_', '.l.') AS previous_league_key,
         replace(nullif(renewed, ''), '_', '.l.') AS next_league_key
  FROM (SELECT *, row_number() OVER (PARTITION BY league_key ORDER BY inserted_timestamp DESC) AS rn FROM leagues)
  WHERE rn = 1
),
walk(league_key, ancestor, depth) AS (
  SELECT league_key, league_key, 0 FROM l
  UNION ALL
  SELECT w.league_key, p.league_key, w.depth + 1
  FROM walk w JOIN l c ON c.league_key = w.ancestor JOIN l p ON p.league_key = c.previous_league_key
  WHERE w.depth < 100
)
SELECT l.league_key, l.season, l.previous_league_key, l.next_league_key, r.ancestor AS chain_root
FROM l JOIN (SELECT league_key, arg_max(ancestor, depth) AS ancestor FROM walk GROUP BY league_key) r
  ON r.league_key = l.league_key
