SELECT league_key, draft_id, name, 'half_ppr' AS scoring_type, '' AS description FROM {{league_headers}}
