WITH m AS (
  SELECT *, CAST(nullif(trim(week), '') AS INTEGER) AS wk FROM (
    SELECT *, row_number() OVER (PARTITION BY week, team_1_key, team_2_key ORDER BY inserted_timestamp DESC) AS rn
    FROM matchups
  ) WHERE rn = 1
),
names AS (
  SELECT CAST(nullif(trim(week), '') AS INTEGER) AS week, team_key, name FROM (
    SELECT *, row_number() OVER (PARTITION BY week, team_key ORDER BY inserted_timestamp DESC) AS rn FROM teams
  ) WHERE rn = 1
)
SELECT m.league_key, m.wk AS week, m.team_1_key, n1.name AS team_1_name,
       CAST(nullif(trim(m.team_1_points), '') AS DECIMAL(8, 2)) AS team_1_points,
       m.team_2_key, n2.name AS team_2_name,
       CAST(nullif(trim(m.team_2_points), '') AS DECIMAL(8, 2)) AS team_2_points,
       m.winner_team_key,
       CASE WHEN coalesce(m.winner_team_key, '') <> '' THEN nw.name END AS winner_team_name
FROM m
LEFT JOIN names n1 ON n1.week = m.wk AND n1.team_key = m.team_1_key
LEFT JOIN names n2 ON n2.week = m.wk AND n2.team_key = m.team_2_key
LEFT JOIN names nw ON nw.week = m.wk AND nw.team_key = m.winner_team_key
