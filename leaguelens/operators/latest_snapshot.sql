SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY week, team_key, player_key
    ORDER BY inserted_timestamp DESC, bye_weeks NULLS FIRST, editorial_team_abr NULLS FIRST, editorial_team_full_name NULLS FIRST,
             editorial_team_key NULLS FIRST, editorial_team_url NULLS FIRST, eligible_positions NULLS FIRST, has_player_notes NULLS FIRST,
             has_recent_player_notes NULLS FIRST, injury_note NULLS FIRST, is_undroppable NULLS FIRST,
             player_notes_last_timestamp NULLS FIRST, position_type NULLS FIRST, primary_position NULLS FIRST,
             selected_position NULLS FIRST, selected_position_is_flex NULLS FIRST, uniform_number NULLS FIRST
  ) AS rn
  FROM rosters
) WHERE rn = 1
