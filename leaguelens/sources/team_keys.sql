WITH l AS (
  SELECT league_key, CAST(nullif(trim(num_teams), '') AS INTEGER) AS n FROM (
    SELECT *, row_number() OVER (PARTITION BY league_key ORDER BY inserted_timestamp DESC) AS rn FROM leagues
  ) WHERE rn = 1
)
SELECT league_key, CAST(i AS INTEGER) AS team_number, league_key || '.t.' || CAST(i AS VARCHAR) AS team_key
FROM l, range(1, l.n + 1) AS r(i)
WHERE l.n > 0
