-- The case facts, without their hashed location ids.
SELECT *
FROM (
    SELECT place_key, report_time AS last_update, confirmed, deaths, recovered, active,
           coalesce(incident_rate, incidence_rate) AS incident_rate, case_fatality_ratio
    FROM ${keyed_reports}
    WHERE report_time IS NOT NULL
)
QUALIFY row_number() OVER (
    PARTITION BY place_key, last_update
    ORDER BY confirmed DESC, deaths DESC, recovered DESC, active DESC, incident_rate DESC,
             case_fatality_ratio DESC
) = 1
