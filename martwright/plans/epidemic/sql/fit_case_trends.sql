WITH points AS (
    SELECT location_id, (epoch(last_update) - epoch(TIMESTAMP '2021-05-01')) / 86400 AS x, max(confirmed) AS y
    FROM cases
    WHERE location_id IS NOT NULL AND confirmed IS NOT NULL
    GROUP BY location_id, last_update
)
SELECT location_id, count(*) AS points, regr_slope(y, x) AS daily_growth,
       regr_intercept(y, x) AS projected_confirmed
FROM points
GROUP BY location_id
HAVING count(*) >= 3
