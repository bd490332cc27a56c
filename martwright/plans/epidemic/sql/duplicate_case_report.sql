SELECT location_id, last_update, count(*) AS duplicate_cases, count(DISTINCT cases) AS distinct_versions,
       min(confirmed) AS min_confirmed, max(confirmed) AS max_confirmed
FROM cases
GROUP BY location_id, last_update
HAVING count(*) > 1
ORDER BY duplicate_cases DESC
