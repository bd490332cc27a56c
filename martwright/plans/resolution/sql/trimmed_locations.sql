-- The locations, with three of their texts also without outer Unicode white space.
SELECT *,
       regexp_replace(state, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed_state,
       regexp_replace(country, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed_country,
       regexp_replace(combined_key, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS trimmed_key
FROM locations
