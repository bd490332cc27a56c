-- The facts of US locations after duplicate locations are merged.
SELECT * FROM ${resolve_entities} facts JOIN ${resolve_locations} places ON id = location_id WHERE country = 'US'
