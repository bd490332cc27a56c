SELECT season, file_name, try_cast(f[1] AS BIGINT) AS fips, f[2] AS admin2, f[3] AS province_state,
       f[4] AS country_region, f[5] AS last_update, try_cast(f[6] AS DOUBLE) AS latitude,
       try_cast(f[7] AS DOUBLE) AS longitude, try_cast(f[8] AS BIGINT) AS confirmed,
       try_cast(f[9] AS BIGINT) AS deaths, try_cast(f[10] AS BIGINT) AS recovered,
       try_cast(f[11] AS BIGINT) AS active, f[12] AS combined_key,
       try_cast(f[13] AS DOUBLE) AS incident_rate, try_cast(f[14] AS DOUBLE) AS case_fatality_ratio
FROM ${line_outcomes}
WHERE outcome = 'loaded'
