WITH wr AS {{weekly_rankings}},
s AS (
  SELECT league_key, CAST(nullif(trim(playoff_start_week), '') AS INTEGER) - 1 AS week FROM (
    SELECT *, row_number() OVER (PARTITION BY league_key ORDER BY inserted_timestamp DESC) AS rn FROM settings
  ) WHERE rn = 1
)
SELECT wr.league_key, wr.team_key, wr.overall_rank, wr.running_total_wins, wr.running_total_losses, wr.running_points_for
FROM wr JOIN s ON s.league_key = wr.league_key AND s.week = wr.week
