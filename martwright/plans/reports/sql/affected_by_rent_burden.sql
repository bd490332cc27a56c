WITH shares AS ${national_profiles}
SELECT label, "percent",
       "percent"::DOUBLE / 100 * (SELECT avg(incident_rate) FROM ${last_us_snapshot}) / 100000 * (
           SELECT max(estimate)::DOUBLE FROM shares WHERE profile = 'demographics' AND label = 'Total population'
       ) AS estimated_affected
FROM shares
WHERE profile = 'housing' AND subcategory = 'gross rent as a percentage of household income'
  AND "percent" IS NOT NULL
ORDER BY label
