WITH wr AS {{weekly_rankings}},
h AS {{league_headers}},
cur AS (
  SELECT league_key, num_teams, playoff_start_week FROM h WHERE season = (SELECT max(season) FROM h)
),
m AS (
  SELECT array_to_string(string_split(team_1_key, '.')[1:3], '.') AS league_key,
         CAST(nullif(trim(week), '') AS INTEGER) AS week, team_1_key, team_2_key
  FROM (
    SELECT *, row_number() OVER (PARTITION BY week, team_1_key, team_2_key ORDER BY inserted_timestamp DESC) AS rn
    FROM matchups
  ) WHERE rn = 1
),
regular AS (
  SELECT m.league_key, m.week,
         least(CAST(nullif(trim(string_split(m.team_1_key, '.')[-1]), '') AS INTEGER),
               CAST(nullif(trim(string_split(m.team_2_key, '.')[-1]), '') AS INTEGER)) AS ord,
         m.team_1_key, m.team_2_key, CAST(NULL AS INTEGER) AS playoff_id, CAST(NULL AS VARCHAR) AS bracket_type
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
  SELECT * FROM (VALUES (1, 1, 4, 'winners'), (2, 2, 3, 'winners'), (3, 5, NULL, 'consolation'),
                        (4, 6, NULL, 'consolation'), (5, 7, 10, 'losers'), (6, 8, 9, 'losers'))
    AS v(playoff_id, better, other, bracket_type)
),
playoff AS (
  SELECT s1.league_key, s1.playoff_start_week AS week, p.playoff_id AS ord, s1.team_key AS team_1_key,
         s2.team_key AS team_2_key, p.playoff_id, p.bracket_type
  FROM pairs p
  JOIN seeds s1 ON s1.seed = p.better
  LEFT JOIN seeds s2 ON s2.league_key = s1.league_key AND s2.seed = p.other
),
numbered AS (
  SELECT *, row_number() OVER (PARTITION BY league_key ORDER BY week, ord, team_1_key, team_2_key NULLS FIRST) AS m
  FROM (SELECT * FROM regular UNION ALL SELECT * FROM playoff)
)
SELECT n.league_key, CAST(n.playoff_id AS INTEGER) AS playoff_id, n.bracket_type,
       CAST(nullif(trim(string_split(n.team_1_key, '.')[-1]), '') AS INTEGER) AS t1,
       CAST(nullif(trim(string_split(n.team_2_key, '.')[-1]), '') AS INTEGER) AS t2,
       CASE WHEN p1.points_for IS NOT NULL AND p2.points_for IS NOT NULL AND p1.points_for <> p2.points_for
                 AND n.team_2_key IS NOT NULL
            THEN CASE WHEN p1.points_for > p2.points_for
                      THEN CAST(nullif(trim(string_split(n.team_1_key, '.')[-1]), '') AS INTEGER)
                      ELSE CAST(nullif(trim(string_split(n.team_2_key, '.')[-1]), '') AS INTEGER) END END AS w,
       CASE WHEN p1.points_for IS NOT NULL AND p2.points_for IS NOT NULL AND p1.points_for <> p2.points_for
                 AND n.team_2_key IS NOT NULL
            THEN CASE WHEN p1.points_for > p2.points_for
                      THEN CAST(nullif(trim(string_split(n.team_2_key, '.')[-1]), '') AS INTEGER)
                      ELSE CAST(nullif(trim(string_split(n.team_1_key, '.')[-1]), '') AS INTEGER) END END AS l,
       1 AS r, CAST(n.m AS INTEGER) AS m
FROM numbered n
LEFT JOIN pts p1 ON p1.league_key = n.league_key AND p1.team_key = n.team_1_key
LEFT JOIN pts p2 ON p2.league_key = n.league_key AND p2.team_key = n.team_2_key
WHERE n.playoff_id IS NOT NULL
