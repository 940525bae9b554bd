WITH refs AS (
  SELECT 'teams.league_key->leagues.league_key' AS check_name, c.league_key AS v FROM teams c
  WHERE coalesce(c.league_key, '') <> '' AND NOT EXISTS (SELECT 1 FROM leagues p WHERE p.league_key = c.league_key)
  UNION ALL
  SELECT 'matchups.team_1_key->teams.team_key', c.team_1_key FROM matchups c
  WHERE coalesce(c.team_1_key, '') <> '' AND NOT EXISTS (SELECT 1 FROM teams p WHERE p.team_key = c.team_1_key)
  UNION ALL
  SELECT 'matchups.team_2_key->teams.team_key', c.team_2_key FROM matchups c
  WHERE coalesce(c.team_2_key, '') <> '' AND NOT EXISTS (SELECT 1 FROM teams p WHERE p.team_key = c.team_2_key)
  UNION ALL
  SELECT 'rosters.team_key->teams.team_key', c.team_key FROM rosters c
  WHERE coalesce(c.team_key, '') <> '' AND NOT EXISTS (SELECT 1 FROM teams p WHERE p.team_key = c.team_key)
  UNION ALL
  SELECT 'draft_results.team_key->teams.team_key', c.team_key FROM draft_results c
  WHERE coalesce(c.team_key, '') <> '' AND NOT EXISTS (SELECT 1 FROM teams p WHERE p.team_key = c.team_key)
)
SELECT check_name, v AS missing_value, CAST(count(*) AS BIGINT) AS child_rows FROM refs GROUP BY check_name, v
