WITH l AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_key ORDER BY inserted_timestamp DESC) AS rn FROM leagues)
  WHERE rn = 1
),
s AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY league_key ORDER BY inserted_timestamp DESC) AS rn FROM settings)
  WHERE rn = 1
)
SELECT l.league_key AS league_id,
       CAST(nullif(trim(l.current_week), '') AS INTEGER) AS leg,
       CAST(nullif(trim(l.current_week), '') AS INTEGER) - 1 AS last_scored_leg,
       CAST(nullif(trim(l.current_week), '') AS INTEGER) - 1 AS last_report,
       CASE WHEN s.waiver_type = 'FR' THEN 2 ELSE 0 END AS waiver_type,
       CAST(nullif(trim(s.playoff_start_week), '') AS INTEGER) AS playoff_week_start,
       CAST(nullif(trim(s.max_teams), '') AS INTEGER) AS num_teams,
       CAST(nullif(trim(s.num_playoff_teams), '') AS INTEGER) AS playoff_teams,
       CAST(nullif(trim(s.trade_reject_time), '') AS INTEGER) AS trade_review_days,
       CAST(nullif(trim(s.waiver_time), '') AS INTEGER) AS daily_waivers_last_ran,
       CAST(nullif(trim(s.uses_playoff_reseeding), '') AS INTEGER) AS playoff_seed_type,
       CAST(nullif(trim(l.start_week), '') AS INTEGER) AS start_week,
       0 AS offseason_adds, 0 AS bench_lock, 0 AS max_keepers, 0 AS taxi_slots, 0 AS waiver_bid_min,
       0 AS disable_adds, 1 AS reserve_allow_out
FROM l JOIN s ON s.league_key = l.league_key
