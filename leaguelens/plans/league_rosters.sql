WITH docs AS {{roster_team_week}},
h AS {{league_headers}},
cur AS (SELECT league_key, current_week FROM h WHERE season = (SELECT max(season) FROM h)),
weeks AS (
  SELECT d.league_id, max(d.week) AS week
  FROM docs d JOIN cur c ON c.league_key = d.league_id
  WHERE d.week <= c.current_week
  GROUP BY d.league_id
)
SELECT d.league_id,
       list(struct_pack(week := d.week, taxi := d.taxi, starters := d.starters, settings := d.settings,
                        roster_id := d.roster_id, reserve := d.reserve, players := d.players, player_map := d.player_map,
                        owner_id := d.owner_id, metadata := d.metadata, league_id := d.league_id, keepers := d.keepers,
                        co_owners := d.co_owners) ORDER BY d.roster_id, d.owner_id) AS league_rosters
FROM docs d JOIN weeks w ON w.league_id = d.league_id AND w.week = d.week
GROUP BY d.league_id
