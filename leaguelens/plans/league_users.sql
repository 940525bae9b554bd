WITH u AS {{league_user}}
SELECT array_to_string(string_split(team_key, '.')[1:3], '.') AS league_id,
       list(struct_pack(team_key := team_key, user_id := user_id, username := username, metadata := metadata,
                        is_owner := is_owner, is_bot := is_bot, display_name := display_name, avatar := avatar)
            ORDER BY CAST(nullif(trim(string_split(team_key, '.')[-1]), '') AS INTEGER) NULLS FIRST, team_key)
         AS league_users
FROM u
GROUP BY 1
