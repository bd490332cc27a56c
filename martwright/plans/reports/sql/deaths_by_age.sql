SELECT label, "percent",
       "percent"::DOUBLE / 100 * (
           SELECT sum(deaths) FROM ${resolved_us_facts}
           WHERE last_update::DATE BETWEEN '2021-01-01' AND '2021-04-14'
       ) AS estimated_deaths
FROM ${national_profiles}
WHERE profile = 'demographics' AND subcategory = 'age' AND subcategory2 IS NULL AND "percent" IS NOT NULL
ORDER BY estimated_deaths DESC
