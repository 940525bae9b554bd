WITH c AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY game, stat_id
      ORDER BY inserted_timestamp DESC, name NULLS FIRST, display_name NULLS FIRST, abbr NULLS FIRST,
               position_type NULLS FIRST, sort_order NULLS FIRST, stat_group NULLS FIRST, enabled NULLS FIRST,
               is_enabled NULLS FIRST, is_excluded_from_display NULLS FIRST, is_only_display_stat NULLS FIRST) AS rn
    FROM (SELECT *, coalesce(nullif(game_key, ''), split_part(league_key, '.', 1)) AS game FROM stat_categories)
  ) WHERE rn = 1
),
fill AS (
  SELECT sid, abbr FROM (
    SELECT CAST(nullif(trim(stat_id), '') AS INTEGER) AS sid, abbr,
           row_number() OVER (PARTITION BY CAST(nullif(trim(stat_id), '') AS INTEGER)
                              ORDER BY inserted_timestamp DESC, abbr DESC) AS rn
    FROM stat_categories
    WHERE abbr <> ''
  ) WHERE rn = 1
)
SELECT c.game AS game_key, c.stat_id, c.name, c.display_name,
       CASE WHEN c.abbr <> '' THEN c.abbr ELSE coalesce(f.abbr, c.abbr) END AS abbr,
       c.position_type, CAST(nullif(trim(c.sort_order), '') AS INTEGER) AS sort_order, c.stat_group, c.enabled,
       c.is_enabled, c.is_excluded_from_display, c.is_only_display_stat
FROM c
LEFT JOIN fill f ON f.sid = CAST(nullif(trim(c.stat_id), '') AS INTEGER)
