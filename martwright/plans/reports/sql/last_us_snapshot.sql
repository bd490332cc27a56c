-- All facts at the last time on 14 April 2021 that a US location reported.
SELECT *
FROM cases
WHERE last_update = (
    SELECT max(last_update) FROM cases JOIN locations ON id = location_id
    WHERE country = 'US' AND last_update::DATE = '2021-04-14'
)
