WITH r1 AS {{postseason_round_one}},
games AS (
  SELECT league_key, m FROM r1
  UNION ALL
  SELECT league_key, CAST(max(m) + o AS INTEGER) AS m
  FROM r1, range(1, 6) AS g(o)
  GROUP BY league_key, o
)
SELECT league_key, m, CAST(row_number() OVER (ORDER BY league_key, m) AS BIGINT) AS bracket_id FROM games
