SELECT league_key AS league_id,
       [struct_pack(draft_id := draft_id, type := type, status := status, season := season,
                    slot_to_roster_id := slot_to_roster_id, draft_order := draft_order)] AS league_drafts
FROM {{draft_document}}
