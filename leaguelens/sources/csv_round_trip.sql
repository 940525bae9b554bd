SELECT nullif(COLUMNS(* EXCLUDE (inserted_timestamp)), ''), inserted_timestamp FROM matchups
