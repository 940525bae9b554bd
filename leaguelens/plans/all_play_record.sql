WITH wr AS {{weekly_rankings}},
weekly AS (
  SELECT a.league_key, a.week, a.team_key, a.points_for,
         CAST(CASE WHEN a.winner_team_key = a.team_key THEN 1 ELSE 0 END AS INTEGER) AS h2h,
         CASE WHEN a.points_for IS NOT NULL THEN CAST(count(b.team_key) FILTER (WHERE b.points_for < a.points_for) AS INTEGER) END AS all_play_wins,
         CASE WHEN a.points_for IS NOT NULL THEN CAST(count(b.team_key) FILTER (WHERE b.points_for > a.points_for) AS INTEGER) END AS all_play_losses,
         CASE WHEN a.points_for IS NOT NULL THEN CAST(count(b.team_key) FILTER (WHERE b.points_for = a.points_for) AS INTEGER) END AS all_play_ties
  FROM wr a
  LEFT JOIN wr b
    ON b.league_key = a.league_key AND b.week IS NOT DISTINCT FROM a.week
   AND b.team_key <> a.team_key AND b.points_for IS NOT NULL
  GROUP BY a.league_key, a.week, a.team_key, a.points_for, a.winner_team_key
),
running AS (
  SELECT *,
         CAST(sum(coalesce(all_play_wins, 0)) OVER t AS INTEGER) AS running_all_play_wins,
         CAST(sum(coalesce(all_play_losses, 0)) OVER t AS INTEGER) AS running_all_play_losses,
         CAST(sum(coalesce(all_play_ties, 0)) OVER t AS INTEGER) AS running_all_play_ties,
         CAST(sum(h2h) OVER t AS INTEGER) AS running_h2h_wins
  FROM weekly
  WINDOW t AS (PARTITION BY league_key, team_key ORDER BY week ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT league_key, week, team_key, points_for, all_play_wins, all_play_losses, all_play_ties,
       running_all_play_wins, running_all_play_losses, running_all_play_ties, running_h2h_wins,
       CASE WHEN running_all_play_wins + running_all_play_losses + running_all_play_ties > 0
            THEN (running_all_play_wins + running_all_play_ties / 2.0)
                 / (running_all_play_wins + running_all_play_losses + running_all_play_ties) END AS all_play_pct
FROM running
