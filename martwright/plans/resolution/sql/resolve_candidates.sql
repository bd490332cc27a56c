WITH losers AS (
    SELECT id, kept_id FROM ${candidate_locations} WHERE id <> kept_id
), facts AS (
    SELECT coalesce(kept_id, location_id) AS id, count(DISTINCT last_update) AS case_count
    FROM cases LEFT JOIN losers ON losers.id = location_id
    GROUP BY 1
)
SELECT id, fips, admin2, city,
       CASE WHEN accepted THEN codes.state ELSE coalesce(patched_state, l.state) END AS state,
       country, latitude, longitude, coalesce(patched_key, combined_key) AS combined_key,
       coalesce(case_count, 0) AS case_count
FROM ${trimmed_locations} l
ANTI JOIN losers USING (id)
LEFT JOIN ${expand_state_codes} codes USING (id)
LEFT JOIN facts USING (id)
LEFT JOIN ${state_patches} p ON misspelling = trimmed_state
