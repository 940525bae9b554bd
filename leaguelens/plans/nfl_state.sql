WITH h AS {{league_headers}}
SELECT league_key, CAST(start_date AS VARCHAR) AS season_start_date, CAST(season - 1 AS VARCHAR) AS previous_season,
       CAST(season AS VARCHAR) AS league_create_season, CAST(season AS VARCHAR) AS league_season,
       CAST(season AS VARCHAR) AS season, 'regular' AS season_type,
       CAST(current_week AS VARCHAR) AS display_week, CAST(current_week AS VARCHAR) AS leg,
       CAST(current_week AS VARCHAR) AS week
FROM h WHERE season = (SELECT max(season) FROM h)
