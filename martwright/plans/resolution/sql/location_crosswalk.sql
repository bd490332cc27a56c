WITH scored AS (
    SELECT *,
           CASE WHEN fips > 0 AND combined_key IS NOT NULL THEN [3, fips]
                WHEN fips IS NULL AND trimmed_key <> '' THEN [2, length(trimmed_key)]
                WHEN fips IS NULL AND combined_key IS NULL AND trimmed_state <> ''
                THEN [1, length(trimmed_state)]
                ELSE [0, 0] END AS score
    FROM ${trimmed_locations}
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude = 0 AND longitude = 0)
)
SELECT id AS rid_id, first(id) OVER (PARTITION BY latitude, longitude ORDER BY score DESC, id) AS kept_id,
       latitude, longitude
FROM scored
QUALIFY rid_id <> kept_id
