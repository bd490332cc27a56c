-- Place keys serve as location ids, since the counts do not depend on which ids are chosen.
WITH daily_reports AS (
    SELECT *, NULL::TIMESTAMP AS last_update_ts, NULL::DOUBLE AS lat, NULL::DOUBLE AS long_,
           NULL::DOUBLE AS incidence_rate
    FROM ${stage_daily_files}
), locations AS (
    SELECT * RENAME (place_key AS id) FROM ${mart_locations}
), cases AS (
    SELECT * RENAME (place_key AS location_id) FROM ${mart_facts}
)
SELECT 'staged' AS stage, count(*) AS row_count FROM daily_reports
UNION ALL SELECT 'rejected_lines', count(*) FROM ${rejected_report_lines}
UNION ALL SELECT 'locations', count(*) FROM locations
UNION ALL SELECT 'cases', count(*) FROM cases
UNION ALL SELECT 'resolved_locations', count(*) FROM ${resolve_locations}
UNION ALL SELECT 'resolved_cases', count(*) FROM ${resolve_entities}
UNION ALL SELECT 'profiles', count(*) FROM ${build_profile_mart}
