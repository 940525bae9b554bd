WITH k AS {{distinct_player_keys}},
n AS (SELECT *, row_number() OVER (PARTITION BY league_key ORDER BY player_key) AS n FROM k)
SELECT league_key, CAST((n - 1) // 25 AS INTEGER) AS batch_no, list(player_key ORDER BY n) AS player_keys,
       min(player_key) AS first_key, max(player_key) AS last_key, CAST(count(*) AS INTEGER) AS size
FROM n
GROUP BY league_key, (n - 1) // 25
