WITH outline AS (
    SELECT *,
           last(CASE WHEN indent = 0 THEN label END IGNORE NULLS) OVER (PARTITION BY area, profile ORDER BY line_no)
               AS section
    FROM ${rebuild_profile_outline}
), cells AS (
    SELECT profile, section, area, path[length(section) + 4:] AS field, first(estimate ORDER BY line_no) AS estimate
    FROM outline LEFT JOIN ${scrub_profile_numbers} USING (area, profile, line_no)
    WHERE section IS NOT NULL AND indent > 0
    GROUP BY ALL
)
SELECT profile, section, area, list(field ORDER BY field) AS fields, list(estimate ORDER BY field) AS estimates
FROM (SELECT DISTINCT profile, section, area FROM cells)
JOIN (SELECT DISTINCT profile, section, field FROM cells) USING (profile, section)
LEFT JOIN cells USING (profile, section, area, field)
GROUP BY ALL
