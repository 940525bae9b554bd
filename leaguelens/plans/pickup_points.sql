WITH mv AS {{transaction_moves}},
adds AS (
  SELECT league_key, transaction_key, slot, player_key, destination_team_key AS team_key,
         CAST(to_timestamp(created) AS DATE) AS d
  FROM mv
  WHERE player_type = 'add' AND status = 'successful' AND coalesce(destination_team_key, '') <> ''
),
dated AS (SELECT *, CASE WHEN month(d) < 3 THEN year(d) - 1 ELSE year(d) END AS season FROM adds),
days AS (
  SELECT *, CAST(d - (make_date(season, 9, 1) + CAST((7 - (isodow(make_date(season, 9, 1)) - 1)) % 7 AS INTEGER) + 2) AS INTEGER)
           AS days
  FROM dated
),
a AS (
  SELECT league_key, transaction_key, slot, player_key, team_key,
         CAST(CASE WHEN days >= 0 AND days < 126 THEN days // 7 + 1 END AS INTEGER) AS pickup_week
  FROM days
),
e AS {{matchup_team_roster}},
w AS (
  SELECT team_key, week, player_key, max(total_points) AS points, bool_or(starter_key IS NOT NULL) AS started
  FROM e GROUP BY 1, 2, 3
)
SELECT a.league_key, a.transaction_key, a.slot, a.player_key, a.team_key, a.pickup_week,
       CAST(count(w.week) AS INTEGER) AS weeks_rostered,
       CAST(count(*) FILTER (WHERE w.started) AS INTEGER) AS started_weeks,
       CAST(coalesce(sum(w.points) FILTER (WHERE w.started), 0) AS DECIMAL(18, 2)) AS started_points,
       CAST(coalesce(sum(w.points), 0) AS DECIMAL(18, 2)) AS rostered_points
FROM a
LEFT JOIN w ON w.team_key = a.team_key AND w.player_key = a.player_key AND w.week >= a.pickup_week
GROUP BY 1, 2, 3, 4, 5, 6
