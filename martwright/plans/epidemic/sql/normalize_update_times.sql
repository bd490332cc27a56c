WITH texts AS (
    SELECT last_update AS raw_text, count(*) AS row_count,
           60 * coalesce(try_cast(last_update[21:22] AS INTEGER), 0)
              + coalesce(try_cast(last_update[24:25] AS INTEGER), 0) AS offset_minutes
    FROM daily_reports
    WHERE last_update IS NOT NULL
    GROUP BY last_update
)
SELECT raw_text,
       CASE WHEN regexp_full_match(raw_text, '\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\+\d\d(:[0-5]\d)?)?')
                 AND offset_minutes <= 18 * 60
            THEN try_strptime(replace(raw_text[1:19], 'T', ' '), '%Y-%m-%d %H:%M:%S')
                 - to_minutes(offset_minutes)
            WHEN regexp_full_match(raw_text, '\d\d?/\d\d?/(\d\d|\d{4}) \d\d?:\d\d')
            THEN try_strptime(regexp_replace(raw_text, '/(\d\d) ', '/20\1 '), '%m/%d/%Y %H:%M')
       END AS parsed_time,
       row_count
FROM texts
