SELECT league_key, draft_id, num_teams AS teams, draft_pick_time AS pick_timer, 15 AS rounds, 1 AS slots_qb,
       1 AS slots_te, 1 AS slots_def, 2 AS slots_rb, 2 AS slots_wr, 2 AS slots_flex, 6 AS slots_bn,
       60 AS nomination_timer, 240 AS autopause_start_time, 960 AS autopause_end_time, 0 AS reversal_round,
       0 AS player_type, 0 AS autostart, 0 AS autopause_enabled, 0 AS alpha_sort, 1 AS cpu_autopick
FROM {{league_headers}}
