WITH st AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY league_key, week, player_key, stat_id
                                 ORDER BY inserted_timestamp DESC, stat_value NULLS FIRST, total_points NULLS FIRST) AS rn
    FROM player_stats
  ) WHERE rn = 1
),
pts AS {{player_stats_points}}
SELECT s.league_key, CAST(nullif(trim(s.week), '') AS INTEGER) AS week, s.player_key,
       CAST(sum(pts.fantasy_points) AS DECIMAL(18, 2)) AS fantasy_points,
       first(CAST(round(CAST(nullif(trim(s.total_points), '') AS DECIMAL(38, 10)), 2) AS DECIMAL(8, 2))
             ORDER BY s.inserted_timestamp DESC,
                      CAST(round(CAST(nullif(trim(s.total_points), '') AS DECIMAL(38, 10)), 2) AS DECIMAL(8, 2)) DESC NULLS LAST)
         AS provider_points,
       CAST(count(*) AS BIGINT) AS stat_count
FROM st AS s JOIN pts ON pts.league_key IS NOT DISTINCT FROM s.league_key
              AND pts.week IS NOT DISTINCT FROM CAST(nullif(trim(s.week), '') AS INTEGER)
              AND pts.player_key = s.player_key AND pts.stat_id = s.stat_id
GROUP BY s.league_key, CAST(nullif(trim(s.week), '') AS INTEGER), s.player_key
