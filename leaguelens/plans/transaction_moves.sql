WITH tx AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY transaction_key ORDER BY inserted_timestamp DESC) AS rn FROM roster_moves
  ) WHERE rn = 1
),
slots AS (
  SELECT league_key, transaction_key, 1 AS slot, player_key_1 AS player_key, player_type_1 AS player_type,
         player_source_type_1 AS source_type, player_destination_type_1 AS destination_type,
         player_destination_team_key_1 AS destination_team_key, status, timestamp FROM tx
  UNION ALL
  SELECT league_key, transaction_key, 2 AS slot, player_key_2 AS player_key, player_type_2 AS player_type,
         player_source_type_2 AS source_type, player_destination_type_2 AS destination_type,
         player_destination_team_key_2 AS destination_team_key, status, timestamp FROM tx
  UNION ALL
  SELECT league_key, transaction_key, 3 AS slot, player_key_3 AS player_key, player_type_3 AS player_type,
         player_source_type_3 AS source_type, player_destination_type_3 AS destination_type,
         player_destination_team_key_3 AS destination_team_key, status, timestamp FROM tx
  UNION ALL
  SELECT league_key, transaction_key, 4 AS slot, player_key_4 AS player_key, player_type_4 AS player_type,
         player_source_type_4 AS source_type, player_destination_type_4 AS destination_type,
         player_destination_team_key_4 AS destination_team_key, status, timestamp FROM tx
  UNION ALL
  SELECT league_key, transaction_key, 5 AS slot, player_key_5 AS player_key, player_type_5 AS player_type,
         player_source_type_5 AS source_type, player_destination_type_5 AS destination_type,
         player_destination_team_key_5 AS destination_team_key, status, timestamp FROM tx
  UNION ALL
  SELECT league_key, transaction_key, 6 AS slot, player_key_6 AS player_key, player_type_6 AS player_type,
         player_source_type_6 AS source_type, player_destination_type_6 AS destination_type,
         player_destination_team_key_6 AS destination_team_key, status, timestamp FROM tx
  UNION ALL
  SELECT league_key, transaction_key, 7 AS slot, player_key_7 AS player_key, player_type_7 AS player_type,
         player_source_type_7 AS source_type, player_destination_type_7 AS destination_type,
         player_destination_team_key_7 AS destination_team_key, status, timestamp FROM tx
  UNION ALL
  SELECT league_key, transaction_key, 8 AS slot, player_key_8 AS player_key, player_type_8 AS player_type,
         player_source_type_8 AS source_type, player_destination_type_8 AS destination_type,
         player_destination_team_key_8 AS destination_team_key, status, timestamp FROM tx
  UNION ALL
  SELECT league_key, transaction_key, 9 AS slot, player_key_9 AS player_key, player_type_9 AS player_type,
         player_source_type_9 AS source_type, player_destination_type_9 AS destination_type,
         player_destination_team_key_9 AS destination_team_key, status, timestamp FROM tx
  UNION ALL
  SELECT league_key, transaction_key, 10 AS slot, player_key_10 AS player_key, player_type_10 AS player_type,
         player_source_type_10 AS source_type, player_destination_type_10 AS destination_type,
         player_destination_team_key_10 AS destination_team_key, status, timestamp FROM tx
)
SELECT league_key, transaction_key, CAST(slot AS INTEGER) AS slot, player_key, player_type, source_type, destination_type,
       destination_team_key,
       CAST(nullif(trim(string_split(destination_team_key, '.')[-1]), '') AS INTEGER) AS roster_id,
       status, CAST(nullif(trim(timestamp), '') AS BIGINT) AS created
FROM slots
WHERE coalesce(player_key, '') <> ''
