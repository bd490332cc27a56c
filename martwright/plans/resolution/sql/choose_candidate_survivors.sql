SELECT * EXCLUDE (kept_id) FROM ${candidate_locations} WHERE id = kept_id
