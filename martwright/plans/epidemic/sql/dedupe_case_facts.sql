SELECT *
FROM cases
QUALIFY row_number() OVER (
    PARTITION BY location_id, last_update
    ORDER BY confirmed DESC, deaths DESC, recovered DESC, active DESC, incident_rate DESC,
             case_fatality_ratio DESC
) = 1
