SELECT team_key, manager_1_id AS user_id, manager_1_name AS username, CAST(NULL AS VARCHAR) AS metadata,
       true AS is_owner, false AS is_bot, name AS display_name, team_logo_url AS avatar
FROM (SELECT *, row_number() OVER (PARTITION BY team_key ORDER BY inserted_timestamp DESC, manager_1_id NULLS FIRST,
                                       manager_1_name NULLS FIRST, name NULLS FIRST, team_logo_url NULLS FIRST) AS rn
      FROM teams)
WHERE rn = 1
