WITH final AS (
  SELECT *, CAST(nullif(trim(team_1_points), '') AS DECIMAL(8, 2)) AS p1, CAST(nullif(trim(team_2_points), '') AS DECIMAL(8, 2)) AS p2
  FROM matchups
  WHERE status = 'postevent' AND trim(team_1_points) <> '' AND trim(team_2_points) <> ''
),
polls AS (
  SELECT *, lag(p1) OVER game AS b1, lag(p2) OVER game AS b2
  FROM final
  WINDOW game AS (PARTITION BY week, team_1_key, team_2_key ORDER BY inserted_timestamp, p1, p2)
)
SELECT league_key, CAST(nullif(trim(week), '') AS INTEGER) AS week, team_1_key, team_2_key, inserted_timestamp AS corrected_at,
       b1 AS team_1_before, p1 AS team_1_after, b2 AS team_2_before, p2 AS team_2_after,
       sign(b1 - b2) <> sign(p1 - p2) AS lead_changed
FROM polls
WHERE b1 <> p1 OR b2 <> p2
