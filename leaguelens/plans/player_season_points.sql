WITH pwp AS {{player_week_points}},
season AS (
  SELECT league_key, player_key,
         CAST(sum(fantasy_points) AS DECIMAL(18, 2)) AS season_points,
         CAST(count(fantasy_points) AS INTEGER) AS weeks_scored
  FROM pwp GROUP BY 1, 2
),
best AS (
  SELECT league_key, player_key, week AS best_week, fantasy_points AS best_points FROM (
    SELECT *, row_number() OVER (PARTITION BY league_key, player_key ORDER BY fantasy_points DESC, week ASC NULLS FIRST) AS rn
    FROM pwp WHERE fantasy_points IS NOT NULL
  ) WHERE rn = 1
)
SELECT s.league_key, s.player_key, s.season_points, s.weeks_scored, b.best_week, b.best_points,
       CAST(rank() OVER (PARTITION BY s.league_key ORDER BY s.season_points DESC NULLS LAST) AS INTEGER) AS points_rank
FROM season s
LEFT JOIN best b ON b.league_key IS NOT DISTINCT FROM s.league_key AND b.player_key = s.player_key
