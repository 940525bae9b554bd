SELECT team_key, CAST(nullif(trim(week), '') AS INTEGER) AS week,
       CAST(trunc(100 - CAST(nullif(trim(faab_balance), '') AS DECIMAL(18, 2))) AS INTEGER) AS budget_used
FROM (SELECT *, row_number() OVER (PARTITION BY week, team_key ORDER BY inserted_timestamp DESC) AS rn FROM teams)
WHERE rn = 1 AND CAST(nullif(trim(week), '') AS INTEGER) > 0
