WITH lines AS (
    SELECT * FROM ${line_outcomes}
    WHERE season IN ('summer2020', 'fall2020', 'winter2021', 'spring2021') AND f IS NOT NULL AND line <> ''
), headers AS (
    SELECT season, len(f) AS width, generate_subscripts(f, 1) AS field_no, unnest([coalesce(x, '') FOR x IN f]) AS header
    FROM (SELECT season, arg_min(f, file_name) AS f FROM lines WHERE line_no = 1 GROUP BY season)
), cells AS (
    SELECT season, file_name, line_no, field_no, f[field_no] AS x,
           CASE WHEN regexp_full_match(x, '[+-]?\d+') THEN try_cast(x AS BIGINT) END AS whole,
           CASE WHEN regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(try_cast(x AS DOUBLE))
                THEN try_cast(x AS DOUBLE) END AS fraction,
           CASE WHEN regexp_full_match(x, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')
                THEN epoch(try_strptime(replace(x, 'T', ' '), '%Y-%m-%d %H:%M:%S')) END AS seconds
    FROM lines JOIN headers USING (season)
    WHERE line_no <> 1 AND len(f) = width
), types AS (
    SELECT season, field_no, header,
           CASE WHEN count(x) = 0 THEN 'string'
                WHEN 10 * count(whole) >= 9 * count(x) THEN 'bigint'
                WHEN 10 * count(fraction) >= 9 * count(x) THEN 'double'
                WHEN 10 * count(seconds) >= 9 * count(x) THEN 'timestamp'
                ELSE 'string' END AS inferred_type
    FROM headers LEFT JOIN cells USING (season, field_no)
    GROUP BY ALL
), loaded AS (
    SELECT season, field_no, line_no, x, whole,
           CASE inferred_type WHEN 'bigint' THEN whole WHEN 'double' THEN fraction WHEN 'timestamp' THEN seconds END AS n
    FROM cells JOIN types USING (season, field_no)
    QUALIFY bool_and(x IS NULL OR n IS NOT NULL OR inferred_type = 'string') OVER (PARTITION BY file_name, line_no)
)
SELECT season, field_no::INTEGER AS field_no, lower(regexp_replace(header, '[^A-Za-z0-9]', '_', 'g')) AS column_name,
       inferred_type, count(line_no) AS row_count, count(line_no) - count(x) AS null_count,
       CASE inferred_type WHEN 'string' THEN count(DISTINCT x) WHEN 'bigint' THEN count(DISTINCT whole)
            ELSE count(DISTINCT n) END AS distinct_count,
       min(n) AS min_value, max(n) AS max_value
FROM types LEFT JOIN loaded USING (season, field_no)
GROUP BY season, field_no, header, inferred_type
