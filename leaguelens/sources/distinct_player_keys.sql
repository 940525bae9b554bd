SELECT DISTINCT regexp_extract(team_key, '^(.*)\.t\.[^.]*$', 1) AS league_key, player_key
FROM rosters WHERE coalesce(player_key, '') <> ''
