WITH shares AS ${national_profiles}
SELECT label, "percent",
       "percent"::DOUBLE / 100 * (
           SELECT avg(case_fatality_ratio) / 100 * avg(incident_rate) / 100000 FROM ${last_us_snapshot}
       ) * (
           SELECT max(estimate)::DOUBLE FROM shares WHERE profile = 'demographics' AND label = 'Total population'
       ) AS projected_deaths
FROM shares
WHERE profile = 'demographics' AND subcategory IN ('one race', 'two or more races') AND subcategory2 IS NULL
ORDER BY label
