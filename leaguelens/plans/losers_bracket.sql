WITH r1 AS {{postseason_round_one}},
r2 AS {{postseason_round_two}},
games AS (
  SELECT league_key, bracket_type, t1, t2, w, l, r, m, CAST(NULL AS MAP(VARCHAR, INTEGER)) AS t1_from,
         CAST(NULL AS MAP(VARCHAR, INTEGER)) AS t2_from, CAST(NULL AS INTEGER) AS p
  FROM r1
  UNION ALL
  SELECT league_key, bracket_type, t1, t2, w, l, r, m, t1_from, t2_from, p FROM r2
)
SELECT league_key AS league_id,
       list(struct_pack(t1 := t1, t2 := t2, w := w, l := l, r := r, m := m, t1_from := t1_from, t2_from := t2_from,
                        p := p) ORDER BY m) AS bracket
FROM games WHERE bracket_type = 'losers'
GROUP BY league_key
