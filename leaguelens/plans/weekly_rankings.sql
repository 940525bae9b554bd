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
names AS (
  SELECT CAST(nullif(trim(week), '') AS INTEGER) AS week, team_key, name FROM (
    SELECT *, row_number() OVER (PARTITION BY week, team_key ORDER BY inserted_timestamp DESC) AS rn FROM teams
  ) WHERE rn = 1
),
g AS (
  SELECT array_to_string(string_split(s.team_key, '.')[1:3], '.') AS league_key, s.week, s.team_key, n.name,
         s.points_for, s.points_against,
         coalesce(nullif(s.declared, ''), CASE WHEN s.points_for > s.points_against THEN s.team_key ELSE s.opponent_key END)
           AS winner_team_key
  FROM sides s LEFT JOIN names n ON n.week = s.week AND n.team_key = s.team_key
),
r1 AS (
  SELECT *, rank() OVER (PARTITION BY league_key, week ORDER BY points_for DESC NULLS FIRST) AS points_rank FROM g
),
r2 AS (
  SELECT *, (CASE WHEN winner_team_key = team_key THEN 1 ELSE 0 END) + (CASE WHEN points_rank <= 5 THEN 1 ELSE 0 END)
              AS week_wins
  FROM r1
),
r3 AS (
  SELECT *, 2 - week_wins AS week_losses,
         sum(points_for) OVER w AS running_points_for,
         sum(points_against) OVER w AS running_points_against,
         sum(week_wins) OVER w AS running_total_wins,
         sum(2 - week_wins) OVER w AS running_total_losses
  FROM r2
  WINDOW w AS (PARTITION BY league_key, team_key ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
),
r4 AS (
  SELECT *, rank() OVER (PARTITION BY league_key, week ORDER BY running_total_wins DESC NULLS FIRST) AS wins_rank,
            rank() OVER (PARTITION BY league_key, week ORDER BY running_points_for DESC NULLS FIRST) AS total_pts_rank
  FROM r3
)
SELECT league_key, week, team_key, name, points_for,
       CAST(running_points_for AS DECIMAL(18, 2)) AS running_points_for, points_against,
       CAST(running_points_against AS DECIMAL(18, 2)) AS running_points_against, winner_team_key,
       CAST(points_rank AS INTEGER) AS points_rank, CAST(week_wins AS INTEGER) AS week_wins,
       CAST(week_losses AS INTEGER) AS week_losses, CAST(running_total_wins AS BIGINT) AS running_total_wins,
       CAST(running_total_losses AS BIGINT) AS running_total_losses, CAST(wins_rank AS INTEGER) AS wins_rank,
       CAST(total_pts_rank AS INTEGER) AS total_pts_rank,
       CAST(rank() OVER (PARTITION BY league_key, week ORDER BY wins_rank, total_pts_rank) AS INTEGER) AS overall_rank
FROM r4
