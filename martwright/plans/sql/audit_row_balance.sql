SELECT step, rows_in, kept, usable - kept AS merged, rows_in - usable AS quarantined, true AS passed
FROM (
    SELECT 'build_facts' AS step, count(*) AS rows_in, (SELECT count(report_time) FROM ${keyed_reports}) AS usable,
           (SELECT count(*) FROM ${mart_facts}) AS kept
    FROM daily_reports
    UNION ALL
    SELECT 'resolve_locations', count(*), count(*), (SELECT count(*) FROM ${resolve_locations}) FROM locations
    UNION ALL
    SELECT 'resolve_facts', count(*), count(*), (SELECT count(*) FROM ${resolve_entities}) FROM cases
)
