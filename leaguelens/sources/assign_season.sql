WITH loads AS (
  SELECT DISTINCT inserted_timestamp, CAST(inserted_timestamp AS DATE) AS d FROM teams
),
s AS (
  SELECT inserted_timestamp, CASE WHEN month(d) < 3 THEN year(d) - 1 ELSE year(d) END AS season FROM loads
)
SELECT inserted_timestamp, CAST(season AS INTEGER) AS season,
       CAST(make_date(season, 9, 1) + CAST((7 - (isodow(make_date(season, 9, 1)) - 1)) % 7 AS INTEGER) AS DATE) AS anchor
FROM s
