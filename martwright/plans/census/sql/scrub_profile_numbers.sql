WITH cleaned AS (
    SELECT area, profile, line_no,
           regexp_replace(label, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS label,
           [CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)') THEN try_cast(x AS DECIMAL(38, 9)) END
            FOR x IN list_prepend(estimate, [
                regexp_replace(y, '[^0-9.]', '', 'g') FOR y IN [error_margin, "percent", error_margin_percent]
            ])] AS n
    FROM census_profiles
)
SELECT area, profile, line_no, label, n[1] AS estimate, n[2] AS error_margin, n[3] AS "percent",
       n[4] AS error_margin_percent
FROM cleaned
WHERE coalesce(n[1], n[2], n[3]) IS NOT NULL
