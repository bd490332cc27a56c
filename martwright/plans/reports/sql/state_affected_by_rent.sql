WITH shares AS ${national_profiles}
SELECT label, "percent",
       "percent"::DOUBLE / 100 * (
           SELECT avg(incident_rate) / 100000 FROM ${resolve_entities}
           WHERE last_update = (SELECT max(last_update) FROM ${resolved_us_facts} WHERE state = 'Texas')
       ) * (
           SELECT max(estimate)::DOUBLE FROM shares WHERE profile = 'demographics' AND label = 'Total population'
       ) * 8.74 / 100 AS estimated_affected
FROM shares
WHERE profile = 'housing' AND subcategory = 'gross rent' AND "percent" IS NOT NULL
ORDER BY label
