WITH k AS (
  SELECT 'teams' AS table_name,
         concat_ws('|', coalesce(week, '\N'), coalesce(team_key, '\N'),
                   coalesce(strftime(inserted_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '\N')) AS key_text,
         count(*) AS occurrences,
         bool_or(week IS NULL OR team_key IS NULL OR inserted_timestamp IS NULL) AS has_null
  FROM teams GROUP BY week, team_key, inserted_timestamp
  UNION ALL
  SELECT 'matchups',
         concat_ws('|', coalesce(week, '\N'), coalesce(team_1_key, '\N'), coalesce(team_2_key, '\N'),
                   coalesce(strftime(inserted_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '\N')),
         count(*),
         bool_or(week IS NULL OR team_1_key IS NULL OR team_2_key IS NULL OR inserted_timestamp IS NULL)
  FROM matchups GROUP BY week, team_1_key, team_2_key, inserted_timestamp
  UNION ALL
  SELECT 'rosters',
         concat_ws('|', coalesce(week, '\N'), coalesce(team_key, '\N'), coalesce(player_key, '\N'),
                   coalesce(strftime(inserted_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '\N')),
         count(*),
         bool_or(week IS NULL OR team_key IS NULL OR player_key IS NULL OR inserted_timestamp IS NULL)
  FROM rosters GROUP BY week, team_key, player_key, inserted_timestamp
  UNION ALL
  SELECT 'player_stats',
         concat_ws('|', coalesce(week, '\N'), coalesce(player_key, '\N'), coalesce(stat_id, '\N'),
                   coalesce(league_key, '\N'), coalesce(strftime(inserted_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '\N')),
         count(*),
         bool_or(week IS NULL OR player_key IS NULL OR stat_id IS NULL OR league_key IS NULL OR inserted_timestamp IS NULL)
  FROM player_stats GROUP BY week, player_key, stat_id, league_key, inserted_timestamp
  UNION ALL
  SELECT 'roster_moves',
         concat_ws('|', coalesce(transaction_key, '\N'), coalesce(strftime(inserted_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '\N')),
         count(*),
         bool_or(transaction_key IS NULL OR inserted_timestamp IS NULL)
  FROM roster_moves GROUP BY transaction_key, inserted_timestamp
  UNION ALL
  SELECT 'draft_results',
         concat_ws('|', coalesce(league_key, '\N'), coalesce(player_key, '\N'),
                   coalesce(strftime(inserted_timestamp, '%Y-%m-%d %H:%M:%S.%f'), '\N')),
         count(*),
         bool_or(league_key IS NULL OR player_key IS NULL OR inserted_timestamp IS NULL)
  FROM draft_results GROUP BY league_key, player_key, inserted_timestamp
)
SELECT table_name, key_text, CAST(occurrences AS BIGINT) AS occurrences, has_null
FROM k
WHERE occurrences > 1 OR has_null
