WITH h AS {{league_headers}},
w AS {{scoring_settings_wide}},
s AS (
  SELECT l.league_key AS league_id,
         CAST(nullif(trim(l.current_week), '') AS INTEGER) AS leg,
         CAST(nullif(trim(l.current_week), '') AS INTEGER) - 1 AS last_scored_leg,
         CAST(nullif(trim(l.current_week), '') AS INTEGER) - 1 AS last_report,
         CASE WHEN st.waiver_type = 'FR' THEN 2 ELSE 0 END AS waiver_type,
         CAST(nullif(trim(st.playoff_start_week), '') AS INTEGER) AS playoff_week_start,
         CAST(nullif(trim(st.max_teams), '') AS INTEGER) AS num_teams,
         CAST(nullif(trim(st.num_playoff_teams), '') AS INTEGER) AS playoff_teams,
         CAST(nullif(trim(st.trade_reject_time), '') AS INTEGER) AS trade_review_days,
         CAST(nullif(trim(st.waiver_time), '') AS INTEGER) AS daily_waivers_last_ran,
         CAST(nullif(trim(st.uses_playoff_reseeding), '') AS INTEGER) AS playoff_seed_type,
         CAST(nullif(trim(l.start_week), '') AS INTEGER) AS start_week
  FROM (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_key ORDER BY inserted_timestamp DESC) AS rn FROM leagues) WHERE rn = 1) l
  JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_key ORDER BY inserted_timestamp DESC) AS rn FROM settings) WHERE rn = 1) st
    ON st.league_key = l.league_key
)
SELECT h.league_key AS league_id, h.num_teams AS total_rosters, h.draft_id, h.name, CAST(NULL AS VARCHAR) AS company_id,
       h.season, 'regular' AS season_type, h.game_code AS sport, 0 AS shard, h.logo_url AS avatar,
       CAST(NULL AS VARCHAR) AS last_message_id, CAST(NULL AS VARCHAR) AS last_read_id,
       CAST(NULL AS VARCHAR) AS last_pinned_message_id, CAST(NULL AS INTEGER) AS last_message_time,
       CAST(NULL AS VARCHAR) AS last_message_text_map, CAST(NULL AS VARCHAR) AS last_message_attachment,
       CAST(NULL AS BOOLEAN) AS last_author_is_bot, CAST(NULL AS VARCHAR) AS last_author_id,
       CAST(NULL AS VARCHAR) AS last_author_display_name, CAST(NULL AS VARCHAR) AS last_author_avatar,
       h.renew AS previous_league_id,
       CASE WHEN h.is_finished = 1 THEN 'complete' ELSE 'in_season' END AS status,
       CASE WHEN h.season >= 2023 THEN ['QB', 'RB', 'RB', 'WR', 'WR', 'TE', 'FLEX', 'FLEX', 'DEF', 'BN', 'BN', 'BN', 'BN', 'BN', 'BN', 'IR']
            WHEN h.season = 2020 THEN ['QB', 'RB', 'RB', 'WR', 'WR', 'TE', 'FLEX', 'K', 'DEF', 'BN', 'BN', 'BN', 'BN', 'BN', 'BN', 'IR', 'IR']
            ELSE ['QB', 'RB', 'RB', 'WR', 'WR', 'TE', 'FLEX', 'K', 'DEF', 'BN', 'BN', 'BN', 'BN', 'BN', 'BN', 'IR'] END AS roster_positions,
       CAST(NULL AS INTEGER) AS group_id, h.league_key || '.winners_bracket' AS bracket_id,
       h.league_key || '.losers_bracket' AS loser_bracket_id,
       CASE WHEN w.league_key IS NOT NULL THEN struct_pack(rush_2pt := w.rush_2pt, pass_2pt := w.pass_2pt, rec_2pt := w.rec_2pt, blk_kick := w.blk_kick, fgmiss := w.fgmiss, fgm_yds := w.fgm_yds, fgm_0_19 := w.fgm_0_19, fgm_20_29 := w.fgm_20_29, fgm_30_39 := w.fgm_30_39, fgm_40_49 := w.fgm_40_49, fgm_50p := w.fgm_50p, fum := w.fum, ff := w.ff, def_st_ff := w.def_st_ff, st_ff := w.st_ff, fum_lost := w.fum_lost, st_fum_rec := w.st_fum_rec, def_st_fum_rec := w.def_st_fum_rec, fum_rec := w.fum_rec, fum_rec_td := w.fum_rec_td, pass_int := w.pass_int, int := w.int, pass_td := w.pass_td, pass_yd := w.pass_yd, xpm := w.xpm, xpmiss := w.xpmiss, pts_allow_0 := w.pts_allow_0, pts_allow_14_20 := w.pts_allow_14_20, pts_allow_1_6 := w.pts_allow_1_6, pts_allow_21_27 := w.pts_allow_21_27, pts_allow_28_34 := w.pts_allow_28_34, pts_allow_35p := w.pts_allow_35p, pts_allow_7_13 := w.pts_allow_7_13, rec := w.rec, rec_td := w.rec_td, rec_yd := w.rec_yd, rush_td := w.rush_td, rush_yd := w.rush_yd, sack := w.sack, safe := w.safe, def_st_td := w.def_st_td, def_td := w.def_td) END AS scoring_settings,
       CASE WHEN s.league_id IS NOT NULL THEN struct_pack(leg := s.leg, last_scored_leg := s.last_scored_leg, last_report := s.last_report, waiver_type := s.waiver_type, playoff_week_start := s.playoff_week_start, num_teams := s.num_teams, playoff_teams := s.playoff_teams, trade_review_days := s.trade_review_days, daily_waivers_last_ran := s.daily_waivers_last_ran, playoff_seed_type := s.playoff_seed_type, start_week := s.start_week, reserve_allow_cov := 1, reserve_slots := 1, offseason_adds := 0, bench_lock := 0, league_average_match := 1, max_keepers := 0, type := 0, pick_trading := 0, daily_waivers := 1, taxi_years := 0, trade_deadline := 13, reserve_allow_sus := 0, reserve_allow_out := 1, playoff_round_type := 0, waiver_day_of_week := 2, taxi_allow_vets := 0, reserve_allow_dnr := 0, commissioner_direct_invite := 0, reserve_allow_doubtful := 0, waiver_clear_days := 1, daily_waivers_days := 5461, taxi_slots := 0, playoff_type := 0, daily_waivers_hour := 9, reserve_allow_na := 0, draft_rounds := 15, taxi_deadline := 0, waiver_bid_min := 0, capacity_override := 0, disable_adds := 0, waiver_budget := 100, league_id := s.league_id) END AS settings,
       struct_pack(keeper_deadline := 0) AS metadata
FROM h
LEFT JOIN w ON w.league_key = h.league_key
LEFT JOIN s ON s.league_id = h.league_key
