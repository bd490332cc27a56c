SELECT *, count(*) OVER (PARTITION BY location_id, last_update) AS tied_rows
FROM (
    SELECT *
    FROM cases
    QUALIFY rank() OVER (
        PARTITION BY location_id, last_update ORDER BY confirmed DESC, deaths DESC, recovered DESC
    ) = 1
)
