SELECT label, "percent",
       "percent"::DOUBLE / 100 * (
           SELECT sum(active) FROM cases JOIN locations ON id = location_id
           WHERE country = 'US' AND last_update::DATE = '2021-01-10'
       ) AS estimated_active
FROM ${national_profiles}
WHERE profile = 'demographics' AND subcategory IN ('Hispanic or Latino', 'Not Hispanic or Latino')
  AND subcategory2 IS NULL
ORDER BY label
