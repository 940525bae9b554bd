WITH s AS (
  SELECT DISTINCT CAST(nullif(trim(season), '') AS INTEGER) AS season FROM leagues
  WHERE CAST(nullif(trim(season), '') AS INTEGER) IS NOT NULL
),
a AS (
  SELECT season, make_date(season, 9, 1) + CAST((7 - (isodow(make_date(season, 9, 1)) - 1)) % 7 AS INTEGER) AS anchor FROM s
)
SELECT season, CAST(w AS INTEGER) AS week,
       CAST(anchor + CAST(2 + 7 * (w - 1) AS INTEGER) AS DATE) AS week_start,
       CAST(anchor + CAST(2 + 7 * (w - 1) + 6 AS INTEGER) AS DATE) AS week_end
FROM a, range(1, 19) AS r(w)
