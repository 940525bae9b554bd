SELECT player_key AS player_id, editorial_team_full_name AS team, full_name, first_name, last_name,
       primary_position AS position, CAST(nullif(trim(uniform_number), '') AS INTEGER) AS number,
       injury_note AS injury_notes, first_ascii_name AS search_first_name, last_ascii_name AS search_last_name,
       CASE WHEN coalesce(eligible_positions, '') = '' THEN CAST([] AS VARCHAR[])
            ELSE string_split(eligible_positions, ',') END AS fantasy_positions,
       CAST(nullif(trim(player_notes_last_timestamp), '') AS BIGINT) AS news_updated, player_id AS yahoo_id,
       'nfl' AS sport, true AS active, struct_pack(rookie_year := CAST(NULL AS VARCHAR)) AS metadata
FROM (
  SELECT *, row_number() OVER (PARTITION BY player_key ORDER BY inserted_timestamp DESC, league_key NULLS FIRST,
                                                                week NULLS FIRST) AS rn
  FROM player_pct_owned
) WHERE rn = 1
