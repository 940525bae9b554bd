WITH h AS {{league_headers}},
d AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY league_key, player_key ORDER BY inserted_timestamp DESC) AS rn FROM draft_results
  ) WHERE rn = 1
),
picks AS (
  SELECT league_key, CAST(nullif(trim(pick), '') AS INTEGER) AS pick_no, CAST(nullif(trim(round), '') AS INTEGER) AS round,
         CAST(nullif(trim(string_split(team_key, '.')[-1]), '') AS INTEGER) AS roster_id, team_key AS picked_by
  FROM d
),
slots AS (
  SELECT league_key, picked_by, min(pick_no) AS draft_slot FROM picks WHERE round = 1 GROUP BY league_key, picked_by
),
teams AS (
  SELECT DISTINCT p.league_key, p.picked_by, p.roster_id, s.draft_slot
  FROM picks p LEFT JOIN slots s ON s.league_key = p.league_key AND s.picked_by = p.picked_by
),
slot_map AS (
  SELECT league_key, map_from_entries(list(struct_pack(k := k, v := v) ORDER BY k)) AS slot_to_roster_id FROM (
    SELECT league_key, CAST(draft_slot AS VARCHAR) AS k, max(CAST(roster_id AS VARCHAR)) AS v
    FROM teams WHERE draft_slot IS NOT NULL GROUP BY 1, 2
  ) GROUP BY league_key
),
order_map AS (
  SELECT league_key, map_from_entries(list(struct_pack(k := k, v := v) ORDER BY k)) AS draft_order FROM (
    SELECT league_key, picked_by AS k, max(CAST(draft_slot AS VARCHAR)) AS v
    FROM teams WHERE picked_by IS NOT NULL GROUP BY 1, 2
  ) GROUP BY league_key
),
maps AS (
  SELECT l.league_key, s.slot_to_roster_id, o.draft_order
  FROM (SELECT DISTINCT league_key FROM teams) l
  LEFT JOIN slot_map s ON s.league_key = l.league_key
  LEFT JOIN order_map o ON o.league_key = l.league_key
)
SELECT h.league_key, h.draft_id, h.draft_type AS type,
       CASE WHEN h.draft_status = 'postdraft' THEN 'complete' ELSE h.draft_status END AS status,
       h.draft_time AS start_time, h.game_code AS sport, h.season, h.league_update_timestamp AS created,
       coalesce(m.slot_to_roster_id, MAP(CAST([] AS VARCHAR[]), CAST([] AS VARCHAR[]))) AS slot_to_roster_id,
       coalesce(m.draft_order, MAP(CAST([] AS VARCHAR[]), CAST([] AS VARCHAR[]))) AS draft_order,
       ['1'] AS creators, 0 AS last_picked, 'regular' AS season_type
FROM h JOIN maps m ON m.league_key = h.league_key
