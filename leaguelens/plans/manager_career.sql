WITH s AS {{team_season_summary}},
owners AS (
  SELECT team_key, manager_1_id, manager_1_name, inserted_timestamp FROM (
    SELECT *, row_number() OVER (PARTITION BY team_key
                                 ORDER BY inserted_timestamp DESC, manager_1_id NULLS FIRST, manager_1_name NULLS FIRST) AS rn
    FROM teams
  ) WHERE rn = 1 AND coalesce(manager_1_id, '') <> ''
),
j AS (SELECT s.*, o.manager_1_id, o.manager_1_name, o.inserted_timestamp FROM s JOIN owners o ON o.team_key = s.team_key),
named AS (
  SELECT manager_1_id, manager_1_name FROM (
    SELECT manager_1_id, manager_1_name,
           row_number() OVER (PARTITION BY manager_1_id ORDER BY inserted_timestamp DESC, manager_1_name DESC NULLS LAST) AS rn
    FROM j
  ) WHERE rn = 1
)
SELECT j.manager_1_id AS manager_id, n.manager_1_name AS manager_name,
       CAST(count(*) AS INTEGER) AS team_seasons, CAST(sum(weeks) AS INTEGER) AS weeks,
       CAST(sum(h2h_wins) AS INTEGER) AS h2h_wins,
       CAST(sum(points_for) AS DECIMAL(18, 2)) AS points_for, CAST(sum(points_against) AS DECIMAL(18, 2)) AS points_against,
       min(final_rank) AS best_final_rank,
       CAST(count(*) FILTER (WHERE final_rank = 1) AS INTEGER) AS first_places
FROM j JOIN named n ON n.manager_1_id = j.manager_1_id
GROUP BY j.manager_1_id, n.manager_1_name
