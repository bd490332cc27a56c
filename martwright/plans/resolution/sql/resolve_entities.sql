WITH moved AS (
    SELECT cases.* REPLACE (coalesce(kept_id, location_id) AS location_id)
    FROM cases LEFT JOIN ${location_crosswalk} merged ON location_id = rid_id
)
SELECT * FROM (WITH cases AS (SELECT * FROM moved) SELECT * FROM ${dedupe_case_facts})
