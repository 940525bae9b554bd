WITH d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY league_key, player_key ORDER BY inserted_timestamp DESC) AS rn FROM draft_results
  ) WHERE rn = 1
),
picks AS (
  SELECT league_key, league_key || '.draft' AS draft_id, CAST(nullif(trim(pick), '') AS INTEGER) AS pick_no,
         CAST(nullif(trim(round), '') AS INTEGER) AS round,
         CAST(nullif(trim(string_split(team_key, '.')[-1]), '') AS INTEGER) AS roster_id,
         player_key AS player_id, team_key AS picked_by
  FROM d
),
slots AS (
  SELECT league_key, picked_by, min(pick_no) AS draft_slot FROM picks WHERE round = 1 GROUP BY league_key, picked_by
),
prof AS {{draft_player_profile}}
SELECT p.draft_id, p.pick_no, p.round, p.roster_id, p.player_id, p.picked_by, s.draft_slot, false AS is_keeper,
       CASE WHEN pr.player_id IS NOT NULL THEN
         struct_pack(player_id := pr.player_id, first_name := pr.first_name, last_name := pr.last_name, team := pr.team, number := pr.number,
                     news_updated := pr.news_updated, injury_status := pr.injury_status,
                     years_exp := pr.years_exp, status := pr.status, sport := pr.sport) END AS metadata
FROM picks p
LEFT JOIN slots s ON s.league_key = p.league_key AND s.picked_by = p.picked_by
LEFT JOIN prof pr ON pr.player_id = p.player_id
