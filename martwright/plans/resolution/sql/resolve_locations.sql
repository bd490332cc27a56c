SELECT * FROM ${standardize_states} places ANTI JOIN ${location_crosswalk} merged ON id = rid_id
