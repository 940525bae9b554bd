WITH wr AS {{weekly_rankings}},
streaks AS {{roster_streaks}},
reduced AS (
  SELECT CAST(nullif(trim(week), '') AS INTEGER) AS week, team_key, player_key, selected_position,
         max(inserted_timestamp) AS ts
  FROM rosters GROUP BY 1, 2, 3, 4
),
kept AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY week, team_key, selected_position ORDER BY ts DESC, player_key NULLS FIRST) AS rn
    FROM reduced
  )
  WHERE rn <= CASE WHEN selected_position IN ('QB', 'TE', 'IR', 'DEF') THEN 1
                   WHEN selected_position IN ('RB', 'WR', 'W/R/T') THEN 2
                   WHEN selected_position = 'BN' THEN 6 END
),
lineups AS (
  SELECT array_to_string(string_split(team_key, '.')[1:3], '.') AS league_id, week, team_key,
         CAST(nullif(trim(string_split(team_key, '.')[-1]), '') AS INTEGER) AS roster_id,
         list(player_key ORDER BY player_key NULLS FIRST, selected_position NULLS FIRST) AS players,
         coalesce(list(player_key ORDER BY player_key NULLS FIRST, selected_position NULLS FIRST)
                    FILTER (WHERE selected_position NOT IN ('BN', 'IR')), CAST([] AS VARCHAR[])) AS starters
  FROM kept GROUP BY 1, 2, 3, 4
),
info AS (
  SELECT team_key, CAST(nullif(trim(week), '') AS INTEGER) AS week,
         CAST(nullif(trim(number_of_moves), '') AS INTEGER) AS total_moves,
         CAST(trunc(100 - CAST(nullif(trim(faab_balance), '') AS DECIMAL(18, 2))) AS INTEGER) AS waiver_budget_used,
         CAST(nullif(trim(waiver_priority), '') AS INTEGER) AS waiver_position
  FROM (SELECT *, row_number() OVER (PARTITION BY week, team_key ORDER BY inserted_timestamp DESC) AS rn FROM teams)
  WHERE rn = 1 AND CAST(nullif(trim(week), '') AS INTEGER) > 0
),
cents AS (
  SELECT team_key, week, running_total_wins, running_total_losses,
         CAST(round(running_points_for * 100) AS BIGINT) AS pf, CAST(round(running_points_against * 100) AS BIGINT) AS pa
  FROM wr
)
SELECT l.league_id, l.week, l.roster_id, l.team_key AS owner_id, l.starters, l.players,
       CAST(NULL AS INTEGER) AS taxi, CAST(NULL AS INTEGER) AS reserve, CAST(NULL AS VARCHAR) AS player_map,
       [CAST(NULL AS VARCHAR)] AS keepers, CAST(NULL AS VARCHAR) AS co_owners,
       struct_pack(wins := CAST(c.running_total_wins AS INTEGER), losses := CAST(c.running_total_losses AS INTEGER),
                   ties := 0, waiver_position := i.waiver_position, waiver_budget_used := i.waiver_budget_used,
                   total_moves := i.total_moves,
                   ppts := CAST(trunc(c.pf / 100) AS INTEGER), ppts_decimal := CAST(((c.pf % 100) + 100) % 100 AS INTEGER),
                   fpts := CAST(trunc(c.pf / 100) AS INTEGER), fpts_decimal := CAST(((c.pf % 100) + 100) % 100 AS INTEGER),
                   fpts_against := CAST(trunc(c.pa / 100) AS INTEGER),
                   fpts_against_decimal := CAST(((c.pa % 100) + 100) % 100 AS INTEGER)) AS settings,
       struct_pack(streak := s.streak, record := s.record) AS metadata
FROM lineups l
JOIN streaks s ON s.team_key = l.team_key AND s.week = l.week
JOIN cents c ON c.team_key = l.team_key AND c.week = l.week
LEFT JOIN info i ON i.team_key = l.team_key AND i.week = l.week
