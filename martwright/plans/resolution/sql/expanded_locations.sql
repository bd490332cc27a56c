-- The locations with US state codes expanded, and the patch that applies to each, if any.
WITH expanded AS (
    SELECT *,
           CASE WHEN upper(trimmed_country) = 'US' THEN 'US' ELSE country END AS new_country,
           CASE WHEN new_country IS DISTINCT FROM 'US' THEN state
                WHEN upper(trimmed_state) <> 'US' THEN coalesce(full_name, trimmed_state) END AS new_state
    FROM ${trimmed_locations} l
    LEFT JOIN ${state_codes} c ON code = upper(trimmed_state)
)
SELECT * FROM expanded LEFT JOIN ${state_patches} p ON misspelling = trimmed_state
