WITH loads AS (
  SELECT DISTINCT inserted_timestamp,
         CAST(timezone('America/Denver', timezone('UTC', inserted_timestamp)) AS DATE) AS d
  FROM player_stats
),
s AS (
  SELECT *, CASE WHEN month(d) < 3 THEN year(d) - 1 ELSE year(d) END AS season FROM loads
),
a AS (
  SELECT *, make_date(season, 9, 1) + CAST((7 - (isodow(make_date(season, 9, 1)) - 1)) % 7 AS INTEGER) AS anchor FROM s
),
dd AS (
  SELECT *, CAST(d - (anchor + 2) AS INTEGER) AS days FROM a
)
SELECT inserted_timestamp, CAST(season AS INTEGER) AS season,
       CAST(CASE WHEN days >= 0 AND days // 7 + 1 <= 18 AND days % 7 < 6 THEN days // 7 + 1 ELSE 0 END AS INTEGER) AS week
FROM dd
