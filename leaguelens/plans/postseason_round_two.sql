WITH r1 AS {{postseason_round_one}},
last AS (SELECT league_key, max(m) AS last_m FROM r1 GROUP BY league_key),
template AS (
  SELECT * FROM (VALUES (1, 'winners', 1, 'w', 2, 'w', 1), (2, 'winners', 1, 'l', 2, 'l', 3),
                        (3, 'consolation', 3, 'b', 4, 'b', 5), (4, 'losers', 5, 'w', 6, 'w', 7),
                        (5, 'losers', 5, 'l', 6, 'l', 9))
    AS v(off, bracket_type, f1, k1, f2, k2, p)
),
g AS (
  SELECT l.league_key, l.last_m, t.* FROM last l, template t
)
SELECT g.league_key, CAST(g.last_m + g.off AS INTEGER) AS m, g.bracket_type,
       CASE g.k1 WHEN 'w' THEN a.w WHEN 'l' THEN a.l ELSE a.t1 END AS t1,
       MAP([g.k1], [a.m]) AS t1_from,
       CASE g.k2 WHEN 'w' THEN b.w WHEN 'l' THEN b.l ELSE b.t1 END AS t2,
       MAP([g.k2], [b.m]) AS t2_from,
       CAST(NULL AS INTEGER) AS w, CAST(NULL AS INTEGER) AS l, 2 AS r, CAST(g.p AS INTEGER) AS p
FROM g
LEFT JOIN r1 a ON a.league_key = g.league_key AND a.playoff_id = g.f1
LEFT JOIN r1 b ON b.league_key = g.league_key AND b.playoff_id = g.f2
