WITH wr AS {{weekly_rankings}},
h AS {{league_headers}},
roster AS {{matchup_team_roster}},
cur AS (
  SELECT league_key, num_teams, playoff_start_week FROM h WHERE season = (SELECT max(season) FROM h)
),
m AS (
  SELECT array_to_string(string_split(team_1_key, '.')[1:3], '.') AS league_key,
         CAST(nullif(trim(week), '') AS INTEGER) AS week, team_1_key, team_2_key,
         CAST(nullif(trim(team_1_points), '') AS DECIMAL(8, 2)) AS team_1_points,
         CAST(nullif(trim(team_2_points), '') AS DECIMAL(8, 2)) AS team_2_points
  FROM (
    SELECT *, row_number() OVER (PARTITION BY week, team_1_key, team_2_key ORDER BY inserted_timestamp DESC) AS rn
    FROM matchups
  ) WHERE rn = 1
),
regular AS (
  SELECT m.league_key, m.week,
         least(CAST(nullif(trim(string_split(m.team_1_key, '.')[-1]), '') AS INTEGER),
               CAST(nullif(trim(string_split(m.team_2_key, '.')[-1]), '') AS INTEGER)) AS ord,
         m.team_1_key, m.team_2_key, m.team_1_points, m.team_2_points
  FROM m JOIN cur c ON c.league_key = m.league_key
  WHERE m.week < c.playoff_start_week
),
seeds AS (
  SELECT wr.league_key, wr.team_key, c.playoff_start_week,
         row_number() OVER (PARTITION BY wr.league_key
                            ORDER BY wr.overall_rank,
                                     CAST(nullif(trim(string_split(wr.team_key, '.')[-1]), '') AS INTEGER) NULLS FIRST,
                                     wr.team_key) AS seed
  FROM wr JOIN cur c ON c.league_key = wr.league_key
  WHERE c.num_teams = 10 AND wr.week = c.playoff_start_week - 1
),
pts AS (
  SELECT wr.league_key, wr.team_key, wr.points_for
  FROM wr JOIN cur c ON c.league_key = wr.league_key
  WHERE c.num_teams = 10 AND wr.week = c.playoff_start_week
),
pairs AS (
  SELECT * FROM (VALUES (1, 1, 4), (2, 2, 3), (3, 5, NULL), (4, 6, NULL), (5, 7, 10), (6, 8, 9)) AS v(playoff_id, better, other)
),
playoff AS (
  SELECT s1.league_key, s1.playoff_start_week AS week, p.playoff_id AS ord, s1.team_key AS team_1_key,
         s2.team_key AS team_2_key, pa.points_for AS team_1_points, pb.points_for AS team_2_points
  FROM pairs p
  JOIN seeds s1 ON s1.seed = p.better
  LEFT JOIN seeds s2 ON s2.league_key = s1.league_key AND s2.seed = p.other
  LEFT JOIN pts pa ON pa.league_key = s1.league_key AND pa.team_key = s1.team_key
  LEFT JOIN pts pb ON pb.league_key = s1.league_key AND pb.team_key = s2.team_key
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY league_key ORDER BY week, ord, team_1_key, team_2_key NULLS FIRST) AS matchup_id
  FROM (SELECT * FROM regular UNION ALL SELECT * FROM playoff)
),
sides AS (
  SELECT league_key, week, matchup_id,
         CAST(nullif(trim(string_split(team_1_key, '.')[-1]), '') AS INTEGER) AS roster_id, team_1_points AS points
  FROM numbered
  UNION ALL
  SELECT league_key, week, matchup_id,
         CAST(nullif(trim(string_split(team_2_key, '.')[-1]), '') AS INTEGER), team_2_points
  FROM numbered
),
entries AS (
  SELECT league_id, week, roster_id, player_key, selected_position, starter_key, total_points FROM roster
),
lineups AS (
  SELECT league_id, week, roster_id,
         list(player_key ORDER BY player_key NULLS FIRST, selected_position NULLS FIRST, starter_key NULLS FIRST,
              total_points NULLS FIRST) AS players,
         list(starter_key ORDER BY player_key NULLS FIRST, selected_position NULLS FIRST, starter_key NULLS FIRST,
              total_points NULLS FIRST) FILTER (WHERE starter_key IS NOT NULL) AS starters,
         list(total_points ORDER BY player_key NULLS FIRST, selected_position NULLS FIRST, starter_key NULLS FIRST,
              total_points NULLS FIRST) FILTER (WHERE starter_key IS NOT NULL AND total_points IS NOT NULL)
           AS starter_points
  FROM entries GROUP BY league_id, week, roster_id
),
point_maps AS (
  SELECT league_id, week, roster_id, map_from_entries(list(struct_pack(k := player_key, v := v) ORDER BY player_key)) AS player_points
  FROM (
    SELECT league_id, week, roster_id, player_key, max(total_points) AS v
    FROM entries WHERE player_key IS NOT NULL GROUP BY ALL
  ) GROUP BY league_id, week, roster_id
)
SELECT s.league_key, s.week, CAST(s.matchup_id AS INTEGER) AS matchup_id, s.roster_id, s.points,
       [CAST(NULL AS DECIMAL(18, 2))] AS custom_points,
       coalesce(l.players, CAST([] AS VARCHAR[])) AS players,
       coalesce(l.starters, CAST([] AS VARCHAR[])) AS starters,
       coalesce(l.starter_points, CAST([] AS DECIMAL(18, 2)[])) AS starter_points,
       CASE WHEN l.league_id IS NULL THEN MAP([''], [CAST(NULL AS DECIMAL(18, 2))])
            ELSE coalesce(pm.player_points, MAP(CAST([] AS VARCHAR[]), CAST([] AS DECIMAL(18, 2)[]))) END AS player_points
FROM sides s
LEFT JOIN lineups l ON l.league_id = s.league_key AND l.week = s.week AND l.roster_id = s.roster_id
LEFT JOIN point_maps pm ON pm.league_id = s.league_key AND pm.week = s.week AND pm.roster_id = s.roster_id
WHERE s.roster_id IS NOT NULL AND s.roster_id <> 0
