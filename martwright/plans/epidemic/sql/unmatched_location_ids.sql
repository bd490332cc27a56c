SELECT location_id, 'no_location' AS problem, count(*) AS case_rows
FROM cases ANTI JOIN locations ON id = location_id
GROUP BY location_id
UNION ALL
SELECT id, 'no_cases', 0
FROM locations ANTI JOIN cases ON id = location_id
