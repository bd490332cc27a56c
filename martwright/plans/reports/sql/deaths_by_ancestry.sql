SELECT label, "percent",
       "percent"::DOUBLE * (
           SELECT sum(deaths) FROM cases JOIN locations ON id = location_id
           WHERE country = 'US' AND last_update::DATE = '2020-12-31'
       ) AS estimated_deaths
FROM ${national_profiles}
WHERE profile = 'social' AND subcategory = 'ancestry'
ORDER BY label
