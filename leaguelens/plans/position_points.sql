WITH e AS {{weekly_lineup}}
SELECT league_id, week, team_key, roster_id,
       CAST(coalesce(sum(total_points) FILTER (WHERE selected_position = 'QB'), 0) AS DECIMAL(18, 2)) AS qb_points,
       CAST(coalesce(sum(total_points) FILTER (WHERE selected_position = 'RB'), 0) AS DECIMAL(18, 2)) AS rb_points,
       CAST(coalesce(sum(total_points) FILTER (WHERE selected_position = 'WR'), 0) AS DECIMAL(18, 2)) AS wr_points,
       CAST(coalesce(sum(total_points) FILTER (WHERE selected_position = 'TE'), 0) AS DECIMAL(18, 2)) AS te_points,
       CAST(coalesce(sum(total_points) FILTER (WHERE selected_position = 'W/R/T'), 0) AS DECIMAL(18, 2)) AS flex_points,
       CAST(coalesce(sum(total_points) FILTER (WHERE selected_position = 'DEF'), 0) AS DECIMAL(18, 2)) AS def_points,
       CAST(coalesce(sum(total_points) FILTER (WHERE selected_position = 'BN'), 0) AS DECIMAL(18, 2)) AS bench_points
FROM e
GROUP BY league_id, week, team_key, roster_id
