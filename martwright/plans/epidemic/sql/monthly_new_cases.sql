WITH increases AS (
    SELECT country, date_trunc('month', last_update)::DATE AS month,
           confirmed - lag(confirmed, 1, 0) OVER (PARTITION BY id ORDER BY last_update) AS increase
    FROM ${resolve_entities} facts
    JOIN ${resolve_locations} places ON id = location_id
    WHERE confirmed IS NOT NULL
)
SELECT country, month, sum(increase)::BIGINT AS new_confirmed, count(*) FILTER (increase < 0) AS corrections
FROM increases
GROUP BY ALL
