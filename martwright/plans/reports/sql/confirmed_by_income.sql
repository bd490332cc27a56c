WITH shares AS ${national_profiles}
SELECT label, "percent",
       "percent"::DOUBLE / 100 * (
           SELECT sum(confirmed) FROM cases JOIN locations ON id = location_id
           WHERE country = 'US' AND last_update::DATE BETWEEN '2021-01-01' AND '2021-04-14'
       ) * (
           SELECT max(estimate)::DOUBLE FROM shares
           WHERE profile = 'economics' AND label = 'Workers 16 years and over'
       ) AS estimated_confirmed
FROM shares
WHERE profile = 'economics' AND category = 'employment' AND subcategory = 'income'
ORDER BY estimated_confirmed DESC
