WITH wr AS {{weekly_rankings}},
last AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY league_key, team_key ORDER BY week DESC NULLS LAST) AS rn FROM wr
  ) WHERE rn = 1
),
best AS (
  SELECT * FROM (
    SELECT league_key, team_key, week, points_for,
           row_number() OVER (PARTITION BY league_key, team_key ORDER BY points_for DESC, week NULLS FIRST) AS rn
    FROM wr WHERE points_for IS NOT NULL
  ) WHERE rn = 1
),
agg AS (
  SELECT league_key, team_key, CAST(count(*) AS INTEGER) AS weeks,
         CAST(sum(CASE WHEN winner_team_key = team_key THEN 1 ELSE 0 END) AS INTEGER) AS h2h_wins,
         CAST(sum(CASE WHEN points_rank <= 5 THEN 1 ELSE 0 END) AS INTEGER) AS top_finishes,
         CAST(sum(points_for) AS DECIMAL(18, 2)) AS points_for,
         CAST(sum(points_against) AS DECIMAL(18, 2)) AS points_against
  FROM wr GROUP BY league_key, team_key
)
SELECT a.league_key, a.team_key, l.name, a.weeks, a.h2h_wins, a.top_finishes,
       l.running_total_wins AS total_wins, l.running_total_losses AS total_losses, a.points_for, a.points_against,
       b.week AS best_week, b.points_for AS best_points, l.overall_rank AS final_rank
FROM agg a
JOIN last l ON l.league_key = a.league_key AND l.team_key = a.team_key
LEFT JOIN best b ON b.league_key = a.league_key AND b.team_key = a.team_key
