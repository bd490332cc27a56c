-- The suspected duplicates, each with the survivor and the number of candidates at its point.
WITH scored AS (
    SELECT *,
           CASE WHEN fips > 0 AND combined_key IS NOT NULL THEN [3, fips]
                WHEN fips IS NULL AND combined_key <> '' THEN [2, length(combined_key)]
                WHEN fips IS NULL AND combined_key IS NULL AND state <> '' THEN [1, length(state)]
                ELSE [0, 0] END AS score
    FROM locations l
    WHERE latitude <> 0 AND longitude <> 0
      AND EXISTS (SELECT 1 FROM locations o WHERE o.latitude = l.latitude AND o.id <> l.id)
      AND EXISTS (SELECT 1 FROM locations o WHERE o.longitude = l.longitude AND o.id <> l.id)
)
SELECT * EXCLUDE (score),
       count(*) OVER (PARTITION BY latitude, longitude) AS candidate_count,
       first(id) OVER (PARTITION BY latitude, longitude ORDER BY score DESC, id) AS kept_id
FROM scored
