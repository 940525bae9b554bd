WITH m AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY week, team_1_key, team_2_key ORDER BY inserted_timestamp DESC) AS rn
    FROM matchups
  ) WHERE rn = 1
),
sides AS (
  SELECT CAST(nullif(trim(week), '') AS INTEGER) AS week, team_1_key AS team_key, team_2_key AS opponent_key,
         CAST(nullif(trim(team_1_points), '') AS DECIMAL(8, 2)) AS points_for,
         CAST(nullif(trim(team_2_points), '') AS DECIMAL(8, 2)) AS points_against,
         winner_team_key AS declared
  FROM m
  UNION ALL
  SELECT CAST(nullif(trim(week), '') AS INTEGER), team_2_key, team_1_key,
         CAST(nullif(trim(team_2_points), '') AS DECIMAL(8, 2)),
         CAST(nullif(trim(team_1_points), '') AS DECIMAL(8, 2)),
         winner_team_key
  FROM m
),
g AS (
  SELECT array_to_string(string_split(team_key, '.')[1:3], '.') AS league_key, week, team_key, opponent_key,
         points_for, points_against,
         coalesce(nullif(declared, ''), CASE WHEN points_for > points_against THEN team_key ELSE opponent_key END)
           AS winner_team_key
  FROM sides
  WHERE coalesce(team_key, '') <> '' AND coalesce(opponent_key, '') <> ''
)
SELECT league_key, team_key, opponent_key,
       CAST(count(*) AS INTEGER) AS games,
       CAST(count(*) FILTER (WHERE winner_team_key = team_key) AS INTEGER) AS wins,
       CAST(count(*) FILTER (WHERE winner_team_key IS DISTINCT FROM team_key) AS INTEGER) AS losses,
       CAST(sum(points_for) AS DECIMAL(18, 2)) AS points_for,
       CAST(sum(points_against) AS DECIMAL(18, 2)) AS points_against,
       max(week) AS last_week
FROM g
GROUP BY league_key, team_key, opponent_key
