SELECT label, "percent",
       "percent"::DOUBLE / 100 * (
           SELECT sum(confirmed) FROM ${resolved_us_facts} WHERE strftime(last_update, '%Y-%m') = '2021-01'
       ) AS estimated_confirmed
FROM ${national_profiles}
WHERE profile = 'social' AND subcategory IN ('School Enrollment', 'Educational Attainment')
  AND "percent" IS NOT NULL
ORDER BY estimated_confirmed
