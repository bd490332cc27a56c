WITH in_us AS (SELECT * FROM ${expanded_locations} WHERE new_country = 'US')
SELECT state, count(*) FILTER (NOT patched) AS before_patches, count(*) FILTER (patched) AS after_patches
FROM (
    SELECT new_state AS state, false AS patched FROM in_us
    UNION ALL
    SELECT coalesce(patched_state, new_state), true FROM in_us
)
GROUP BY state
