SELECT * FROM locations
UNION ALL BY NAME
SELECT DISTINCT location_id AS id, 'Unknown' AS country
FROM cases
WHERE location_id IS NOT NULL AND location_id NOT IN (SELECT id FROM locations)
