WITH picks AS (
  SELECT league_key, player_key, pick, round, team_key
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY league_key, player_key
      ORDER BY inserted_timestamp DESC, CAST(pick AS VARCHAR) NULLS FIRST, CAST(round AS VARCHAR) NULLS FIRST,
               CAST(team_key AS VARCHAR) NULLS FIRST) AS rn
    FROM draft_results
  ) WHERE rn = 1
),
pwp AS {{player_week_points}},
season AS (
  SELECT league_key, player_key, sum(fantasy_points) AS season_points, count(fantasy_points) AS weeks_scored
  FROM pwp GROUP BY 1, 2
),
scored AS (
  SELECT p.league_key, p.league_key || '.draft' AS draft_id,
         CAST(nullif(trim(p.pick), '') AS INTEGER) AS pick_no,
         CAST(nullif(trim(p.round), '') AS INTEGER) AS round,
         CAST(nullif(trim(string_split(p.team_key, '.')[-1]), '') AS INTEGER) AS roster_id,
         p.team_key AS picked_by, p.player_key AS player_id,
         CAST(coalesce(s.season_points, 0) AS DECIMAL(18, 2)) AS season_points,
         CAST(coalesce(s.weeks_scored, 0) AS INTEGER) AS weeks_scored
  FROM picks p
  LEFT JOIN season s ON s.league_key = p.league_key AND s.player_key = p.player_key
)
SELECT *, CAST(rank() OVER (PARTITION BY league_key ORDER BY season_points DESC) AS INTEGER) AS points_rank,
       CAST(pick_no - rank() OVER (PARTITION BY league_key ORDER BY season_points DESC) AS INTEGER) AS value
FROM scored
