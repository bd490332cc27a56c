WITH earlier_reports AS (
    SELECT * FROM daily_reports WHERE season <> 'spring2021'
), stored AS (
    WITH daily_reports AS (SELECT * FROM earlier_reports) SELECT * FROM ${mart_facts}
)
SELECT merged.*,
       CASE WHEN stored.place_key IS NULL THEN 'inserted'
            WHEN merged IS DISTINCT FROM stored THEN 'updated'
            ELSE 'kept' END AS change
FROM ${mart_facts} merged
LEFT JOIN stored ON stored.place_key = merged.place_key AND stored.last_update = merged.last_update
