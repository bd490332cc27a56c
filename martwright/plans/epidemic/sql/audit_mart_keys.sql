SELECT *, violations = 0 AS passed
FROM (
    SELECT 'locations_id_not_null' AS check_name, count(*) AS checked_rows, count(*) - count(id) AS violations
    FROM locations
    UNION ALL
    SELECT 'locations_primary_key', count(*), count(*) - count(DISTINCT id) FROM locations
    UNION ALL
    SELECT 'cases_location_not_null', count(*), count(*) - count(location_id) FROM cases
    UNION ALL
    SELECT 'cases_primary_key', count(*), count(*) - count(DISTINCT (location_id, last_update)) FROM cases
    UNION ALL
    SELECT 'cases_foreign_key', count(*), count(*) - count(id)
    FROM cases LEFT JOIN locations ON id = location_id
)
