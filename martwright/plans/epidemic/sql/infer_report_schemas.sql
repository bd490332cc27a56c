WITH lines AS (
    SELECT * FROM ${line_fields} WHERE file_name LIKE '%.csv' AND fields IS NOT NULL
), headers AS (
    SELECT file_name, len(fields) AS width, generate_subscripts(fields, 1) AS field_no, unnest(fields) AS header
    FROM lines
    WHERE line_no = 1 AND line <> ''
), cells AS (
    SELECT h.file_name, field_no, header, nullif(l.fields[field_no], '') AS x
    FROM headers h
    LEFT JOIN lines l ON l.file_name = h.file_name AND l.line_no <> 1 AND len(l.fields) <= h.width
)
SELECT file_name, field_no::INTEGER AS field_no,
       lower(regexp_replace(header, '[^A-Za-z0-9]', '_', 'g')) AS column_name,
       CASE count(x)
           WHEN 0 THEN 'string'
           WHEN count(try_cast(x AS BIGINT)) FILTER (regexp_full_match(x, '[+-]?\d+')) THEN 'bigint'
           WHEN count(*) FILTER (regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                 AND isfinite(try_cast(x AS DOUBLE))) THEN 'double'
           WHEN count(try_strptime(replace(x, 'T', ' '), '%Y-%m-%d %H:%M:%S'))
                FILTER (regexp_full_match(x, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d')) THEN 'timestamp'
           ELSE 'string' END AS inferred_type,
       count(x) AS value_count
FROM cells
GROUP BY file_name, field_no, header
