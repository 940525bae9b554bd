WITH d AS (
  SELECT DISTINCT nullif(week, '') AS week,
         nullif(team_1_key, '') AS team_1_key,
         nullif(team_2_key, '') AS team_2_key,
         nullif(is_consolation, '') AS is_consolation,
         nullif(is_matchup_recap_available, '') AS is_matchup_recap_available,
         nullif(is_playoffs, '') AS is_playoffs,
         nullif(is_tied, '') AS is_tied,
         nullif(league_key, '') AS league_key,
         nullif(matchup_grade_1_grade, '') AS matchup_grade_1_grade,
         nullif(matchup_grade_1_team_key, '') AS matchup_grade_1_team_key,
         nullif(matchup_grade_2_grade, '') AS matchup_grade_2_grade,
         nullif(matchup_grade_2_team_key, '') AS matchup_grade_2_team_key,
         nullif(matchup_recap_title, '') AS matchup_recap_title,
         nullif(matchup_recap_url, '') AS matchup_recap_url,
         nullif(status, '') AS status,
         nullif(team_1_points, '') AS team_1_points,
         nullif(team_1_projected_points, '') AS team_1_projected_points,
         nullif(team_1_win_probability, '') AS team_1_win_probability,
         nullif(team_2_points, '') AS team_2_points,
         nullif(team_2_projected_points, '') AS team_2_projected_points,
         nullif(team_2_win_probability, '') AS team_2_win_probability,
         nullif(week_end, '') AS week_end,
         nullif(week_start, '') AS week_start,
         nullif(winner_team_key, '') AS winner_team_key,
         inserted_timestamp
  FROM matchups
),
l AS (
  SELECT *,
         lag(is_consolation) OVER w AS prev_is_consolation,
         lag(is_matchup_recap_available) OVER w AS prev_is_matchup_recap_available,
         lag(is_playoffs) OVER w AS prev_is_playoffs,
         lag(is_tied) OVER w AS prev_is_tied,
         lag(league_key) OVER w AS prev_league_key,
         lag(matchup_grade_1_grade) OVER w AS prev_matchup_grade_1_grade,
         lag(matchup_grade_1_team_key) OVER w AS prev_matchup_grade_1_team_key,
         lag(matchup_grade_2_grade) OVER w AS prev_matchup_grade_2_grade,
         lag(matchup_grade_2_team_key) OVER w AS prev_matchup_grade_2_team_key,
         lag(matchup_recap_title) OVER w AS prev_matchup_recap_title,
         lag(matchup_recap_url) OVER w AS prev_matchup_recap_url,
         lag(status) OVER w AS prev_status,
         lag(team_1_points) OVER w AS prev_team_1_points,
         lag(team_1_projected_points) OVER w AS prev_team_1_projected_points,
         lag(team_1_win_probability) OVER w AS prev_team_1_win_probability,
         lag(team_2_points) OVER w AS prev_team_2_points,
         lag(team_2_projected_points) OVER w AS prev_team_2_projected_points,
         lag(team_2_win_probability) OVER w AS prev_team_2_win_probability,
         lag(week_end) OVER w AS prev_week_end,
         lag(week_start) OVER w AS prev_week_start,
         lag(winner_team_key) OVER w AS prev_winner_team_key,
         row_number() OVER w AS rn
  FROM d
  WINDOW w AS (PARTITION BY week, team_1_key, team_2_key ORDER BY inserted_timestamp)
)
SELECT week, team_1_key, team_2_key, team_1_points, team_2_points, winner_team_key, status, inserted_timestamp
FROM l
WHERE rn = 1 OR NOT (
  is_consolation IS NOT DISTINCT FROM prev_is_consolation
  AND is_matchup_recap_available IS NOT DISTINCT FROM prev_is_matchup_recap_available
  AND is_playoffs IS NOT DISTINCT FROM prev_is_playoffs
  AND is_tied IS NOT DISTINCT FROM prev_is_tied
  AND league_key IS NOT DISTINCT FROM prev_league_key
  AND matchup_grade_1_grade IS NOT DISTINCT FROM prev_matchup_grade_1_grade
  AND matchup_grade_1_team_key IS NOT DISTINCT FROM prev_matchup_grade_1_team_key
  AND matchup_grade_2_grade IS NOT DISTINCT FROM prev_matchup_grade_2_grade
  AND matchup_grade_2_team_key IS NOT DISTINCT FROM prev_matchup_grade_2_team_key
  AND matchup_recap_title IS NOT DISTINCT FROM prev_matchup_recap_title
  AND matchup_recap_url IS NOT DISTINCT FROM prev_matchup_recap_url
  AND status IS NOT DISTINCT FROM prev_status
  AND team_1_points IS NOT DISTINCT FROM prev_team_1_points
  AND team_1_projected_points IS NOT DISTINCT FROM prev_team_1_projected_points
  AND team_1_win_probability IS NOT DISTINCT FROM prev_team_1_win_probability
  AND team_2_points IS NOT DISTINCT FROM prev_team_2_points
  AND team_2_projected_points IS NOT DISTINCT FROM prev_team_2_projected_points
  AND team_2_win_probability IS NOT DISTINCT FROM prev_team_2_win_probability
  AND week_end IS NOT DISTINCT FROM prev_week_end
  AND week_start IS NOT DISTINCT FROM prev_week_start
  AND winner_team_key IS NOT DISTINCT FROM prev_winner_team_key
)
