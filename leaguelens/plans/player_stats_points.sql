WITH st AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY league_key, week, player_key, stat_id
                                 ORDER BY inserted_timestamp DESC, stat_value NULLS FIRST, total_points NULLS FIRST) AS rn
    FROM player_stats
  ) WHERE rn = 1
),
w AS (
  SELECT league_key, stat_id, value FROM (
    SELECT *, row_number() OVER (PARTITION BY league_key, stat_id ORDER BY inserted_timestamp DESC, value NULLS FIRST) AS rn
    FROM stat_modifiers
  ) WHERE rn = 1
),
c AS (
  SELECT game, stat_id, display_name FROM (
    SELECT *, row_number() OVER (PARTITION BY game, stat_id ORDER BY inserted_timestamp DESC, display_name NULLS FIRST) AS rn
    FROM (SELECT *, coalesce(nullif(game_key, ''), split_part(league_key, '.', 1)) AS game FROM stat_categories)
  ) WHERE rn = 1
),
p AS (
  SELECT league_key, player_key, full_name FROM (
    SELECT *, row_number() OVER (PARTITION BY league_key, player_key ORDER BY inserted_timestamp DESC, full_name NULLS FIRST) AS rn
    FROM players
  ) WHERE rn = 1
),
scored AS (
  SELECT st.league_key, CAST(nullif(trim(st.week), '') AS INTEGER) AS week, st.player_key, p.full_name, st.stat_id,
         c.display_name,
         CAST(round(CAST(nullif(trim(st.stat_value), '') AS DECIMAL(38, 10)), 0) AS DECIMAL(8, 0)) AS stat_value,
         coalesce(CAST(round(CAST(nullif(trim(w.value), '') AS DECIMAL(38, 10)), 2) AS DECIMAL(8, 2)), 0) AS stat_modifier,
         CAST(round(CAST(nullif(trim(st.total_points), '') AS DECIMAL(38, 10)), 2) AS DECIMAL(8, 2)) AS total_points,
         st.inserted_timestamp
  FROM st
  LEFT JOIN w ON w.league_key = st.league_key AND w.stat_id = st.stat_id
  LEFT JOIN c ON c.game = split_part(st.league_key, '.', 1) AND c.stat_id = st.stat_id
  LEFT JOIN p ON p.league_key = st.league_key AND p.player_key = st.player_key
)
SELECT league_key, week, player_key, full_name, stat_id, display_name, stat_value,
       CAST(stat_modifier AS DECIMAL(8, 2)) AS stat_modifier,
       CAST(stat_value * stat_modifier AS DECIMAL(8, 2)) AS fantasy_points, total_points
FROM scored
