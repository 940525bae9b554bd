SELECT nullif(week, '') AS week, nullif(player_key, '') AS player_key, nullif(stat_id, '') AS stat_id,
       nullif(league_key, '') AS league_key, nullif(stat_value, '') AS stat_value,
       nullif(total_points, '') AS total_points, min(inserted_timestamp) AS inserted_timestamp
FROM player_stats
GROUP BY 1, 2, 3, 4, 5, 6
