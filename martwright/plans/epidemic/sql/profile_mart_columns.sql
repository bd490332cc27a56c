WITH described AS (
    SELECT 'locations' AS table_name, *, row_number() OVER () AS column_no FROM (DESCRIBE locations)
    UNION ALL
    SELECT 'cases', *, row_number() OVER () FROM (DESCRIBE cases)
), counted AS (
    SELECT 'locations' AS table_name, *, (SELECT count(*) FROM locations) AS row_count
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM locations) ON COLUMNS(*) INTO NAME column_name VALUE filled)
    UNION ALL
    SELECT 'cases', *, (SELECT count(*) FROM cases)
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM cases) ON COLUMNS(*) INTO NAME column_name VALUE filled)
)
SELECT table_name, column_name, column_no::INTEGER AS column_no,
       CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                        ELSE lower(column_type) END AS data_type,
       row_count, row_count - filled AS null_count
FROM described JOIN counted USING (table_name, column_name)
