WITH shaped AS (
    SELECT season, 'province_state' AS column_name, province_state AS x,
           CASE WHEN x IS NULL THEN 'null' WHEN x LIKE '%,%' THEN 'comma' ELSE 'plain' END AS shape
    FROM daily_reports
    UNION ALL
    SELECT season, 'last_update', last_update AS x,
           CASE WHEN x IS NULL THEN 'null'
                WHEN x LIKE '%/%' THEN CASE length(split_part(split_part(x, ' ', 1), '/', 3))
                                           WHEN 2 THEN 'slash_2' WHEN 4 THEN 'slash_4' ELSE 'other' END
                WHEN x LIKE '%-%' AND x LIKE '% %' AND x LIKE '%+%' THEN 'offset'
                WHEN x LIKE '%-%' AND x LIKE '% %' THEN 'hyphen'
                WHEN x LIKE '%-%' AND x LIKE '%T%' THEN 'iso_t'
                ELSE 'other' END
    FROM daily_reports
)
SELECT season, column_name, shape, count(*) AS row_count, count(DISTINCT x) AS distinct_values,
       min(x) AS example
FROM shaped
GROUP BY ALL
