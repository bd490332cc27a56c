-- The location dimension, without its hashed ids.
SELECT place_key, fips, admin2,
       CASE WHEN province_state LIKE '%,%' THEN split_part(province_state, ',', 1) END AS city,
       CASE WHEN province_state LIKE '%,%' THEN split_part(province_state, ',', 2)
            ELSE province_state END AS state,
       country_region AS country, latitude, longitude, combined_key
FROM (
    SELECT * REPLACE (coalesce(latitude, lat) AS latitude, coalesce(longitude, long_) AS longitude)
    FROM ${keyed_reports}
)
QUALIFY row_number() OVER (
    PARTITION BY place_key
    ORDER BY latitude DESC, longitude DESC, combined_key DESC, fips DESC, admin2 DESC, province_state DESC,
             country_region DESC
) = 1
