-- Each line with its season, its fields and what a load does with it.
WITH dated AS (
    SELECT *,
           try_strptime(regexp_extract(file_name, '(?:^|/)(\d\d-\d\d-\d{4})\.csv$', 1), '%m-%d-%Y') AS day
    FROM ${line_fields}
), seasonal AS (
    SELECT *,
           CASE WHEN day < '2020-01-01' THEN NULL
                WHEN day < '2020-03-01' THEN 'winter2020'
                WHEN day < '2020-06-01' THEN 'spring2020'
                WHEN day < '2020-09-01' THEN 'summer2020'
                WHEN day < '2020-12-01' THEN 'fall2020'
                WHEN day < '2021-03-01' THEN 'winter2021'
                WHEN day < '2021-05-01' THEN 'spring2021' END AS season
    FROM dated
)
SELECT file_name, line_no, line, season, [nullif(field, '') FOR field IN fields] AS f,
       CASE WHEN line_no = 1 THEN 'header'
            WHEN season IS NULL THEN 'no_season'
            WHEN line = '' THEN 'empty'
            WHEN fields IS NULL THEN 'bad_quotes'
            WHEN len(fields) > 14 THEN 'too_long'
            WHEN len(fields) < 14 AND season <> 'winter2020' THEN 'too_short'
            WHEN list_bool_or([
                     x <> '' AND NOT (regexp_full_match(x, '[+-]?\d+') AND try_cast(x AS BIGINT) IS NOT NULL)
                     FOR x IN list_select(fields, [1, 8, 9, 10, 11])
                 ]) OR list_bool_or([
                     x <> '' AND NOT (regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                                      AND coalesce(isfinite(try_cast(x AS DOUBLE)), false))
                     FOR x IN list_select(fields, [6, 7, 13, 14])
                 ]) THEN 'bad_number'
            ELSE 'loaded' END AS outcome
FROM seasonal
