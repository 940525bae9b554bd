WITH lg AS {{scoring_settings_long}},
leagues AS (SELECT DISTINCT game_key, league_key FROM lg WHERE league_key IS NOT NULL),
w AS (SELECT league_key, display_name, max(stat_modifier) AS v FROM lg WHERE league_key IS NOT NULL GROUP BY 1, 2),
k AS (SELECT game_key, list(DISTINCT display_name) AS slugs FROM lg GROUP BY 1)
SELECT l.game_key, l.league_key,
       CAST(coalesce(max(CASE WHEN w.display_name = '2_pt' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, '2_pt') THEN 0 END) AS DECIMAL(4, 2)) AS rush_2pt,
       CAST(coalesce(max(CASE WHEN w.display_name = '2_pt' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, '2_pt') THEN 0 END) AS DECIMAL(4, 2)) AS pass_2pt,
       CAST(coalesce(max(CASE WHEN w.display_name = '2_pt' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, '2_pt') THEN 0 END) AS DECIMAL(4, 2)) AS rec_2pt,
       CAST(coalesce(max(CASE WHEN w.display_name = 'blk_kick' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'blk_kick') THEN 0 END) AS DECIMAL(4, 2)) AS blk_kick,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fg_miss' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fg_miss') THEN 0 END) AS DECIMAL(4, 2)) AS fgmiss,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fg_yds' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fg_yds') THEN 0 END) AS DECIMAL(4, 2)) AS fgm_yds,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fgm_0_19' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fgm_0_19') THEN 0 END) AS DECIMAL(4, 2)) AS fgm_0_19,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fgm_20_29' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fgm_20_29') THEN 0 END) AS DECIMAL(4, 2)) AS fgm_20_29,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fgm_30_39' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fgm_30_39') THEN 0 END) AS DECIMAL(4, 2)) AS fgm_30_39,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fgm_40_49' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fgm_40_49') THEN 0 END) AS DECIMAL(4, 2)) AS fgm_40_49,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fgm_50_' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fgm_50_') THEN 0 END) AS DECIMAL(4, 2)) AS fgm_50p,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fum' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fum') THEN 0 END) AS DECIMAL(4, 2)) AS fum,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fum_force' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fum_force') THEN 0 END) AS DECIMAL(4, 2)) AS ff,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fum_force' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fum_force') THEN 0 END) AS DECIMAL(4, 2)) AS def_st_ff,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fum_force' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fum_force') THEN 0 END) AS DECIMAL(4, 2)) AS st_ff,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fum_lost' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fum_lost') THEN 0 END) AS DECIMAL(4, 2)) AS fum_lost,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fum_rec' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fum_rec') THEN 0 END) AS DECIMAL(4, 2)) AS st_fum_rec,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fum_rec' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fum_rec') THEN 0 END) AS DECIMAL(4, 2)) AS def_st_fum_rec,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fum_rec' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fum_rec') THEN 0 END) AS DECIMAL(4, 2)) AS fum_rec,
       CAST(coalesce(max(CASE WHEN w.display_name = 'fum_ret_td' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'fum_ret_td') THEN 0 END) AS DECIMAL(4, 2)) AS fum_rec_td,
       CAST(coalesce(max(CASE WHEN w.display_name = 'int' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'int') THEN 0 END) AS DECIMAL(4, 2)) AS pass_int,
       CAST(coalesce(max(CASE WHEN w.display_name = 'int' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'int') THEN 0 END) AS DECIMAL(4, 2)) AS int,
       CAST(coalesce(max(CASE WHEN w.display_name = 'pass_td' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'pass_td') THEN 0 END) AS DECIMAL(4, 2)) AS pass_td,
       CAST(coalesce(max(CASE WHEN w.display_name = 'pass_yds' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'pass_yds') THEN 0 END) AS DECIMAL(4, 2)) AS pass_yd,
       CAST(coalesce(max(CASE WHEN w.display_name = 'pat_made' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'pat_made') THEN 0 END) AS DECIMAL(4, 2)) AS xpm,
       CAST(coalesce(max(CASE WHEN w.display_name = 'pat_miss' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'pat_miss') THEN 0 END) AS DECIMAL(4, 2)) AS xpmiss,
       CAST(coalesce(max(CASE WHEN w.display_name = 'pts_allow_0' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'pts_allow_0') THEN 0 END) AS DECIMAL(4, 2)) AS pts_allow_0,
       CAST(coalesce(max(CASE WHEN w.display_name = 'pts_allow_14_20' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'pts_allow_14_20') THEN 0 END) AS DECIMAL(4, 2)) AS pts_allow_14_20,
       CAST(coalesce(max(CASE WHEN w.display_name = 'pts_allow_1_6' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'pts_allow_1_6') THEN 0 END) AS DECIMAL(4, 2)) AS pts_allow_1_6,
       CAST(coalesce(max(CASE WHEN w.display_name = 'pts_allow_21_27' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'pts_allow_21_27') THEN 0 END) AS DECIMAL(4, 2)) AS pts_allow_21_27,
       CAST(coalesce(max(CASE WHEN w.display_name = 'pts_allow_28_34' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'pts_allow_28_34') THEN 0 END) AS DECIMAL(4, 2)) AS pts_allow_28_34,
       CAST(coalesce(max(CASE WHEN w.display_name = 'pts_allow_35_' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'pts_allow_35_') THEN 0 END) AS DECIMAL(4, 2)) AS pts_allow_35p,
       CAST(coalesce(max(CASE WHEN w.display_name = 'pts_allow_7_13' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'pts_allow_7_13') THEN 0 END) AS DECIMAL(4, 2)) AS pts_allow_7_13,
       CAST(coalesce(max(CASE WHEN w.display_name = 'rec' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'rec') THEN 0 END) AS DECIMAL(4, 2)) AS rec,
       CAST(coalesce(max(CASE WHEN w.display_name = 'rec_td' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'rec_td') THEN 0 END) AS DECIMAL(4, 2)) AS rec_td,
       CAST(coalesce(max(CASE WHEN w.display_name = 'rec_yds' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'rec_yds') THEN 0 END) AS DECIMAL(4, 2)) AS rec_yd,
       CAST(coalesce(max(CASE WHEN w.display_name = 'rush_td' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'rush_td') THEN 0 END) AS DECIMAL(4, 2)) AS rush_td,
       CAST(coalesce(max(CASE WHEN w.display_name = 'rush_yds' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'rush_yds') THEN 0 END) AS DECIMAL(4, 2)) AS rush_yd,
       CAST(coalesce(max(CASE WHEN w.display_name = 'sack' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'sack') THEN 0 END) AS DECIMAL(4, 2)) AS sack,
       CAST(coalesce(max(CASE WHEN w.display_name = 'safe' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'safe') THEN 0 END) AS DECIMAL(4, 2)) AS safe,
       CAST(coalesce(max(CASE WHEN w.display_name = 'td' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'td') THEN 0 END) AS DECIMAL(4, 2)) AS def_st_td,
       CAST(coalesce(max(CASE WHEN w.display_name = 'td' THEN w.v END),
                     CASE WHEN list_contains(k.slugs, 'td') THEN 0 END) AS DECIMAL(4, 2)) AS def_td
FROM leagues l
LEFT JOIN w ON w.league_key = l.league_key
LEFT JOIN k ON k.game_key = l.game_key
GROUP BY l.game_key, l.league_key, k.slugs
