-- The reports that have a country, with their place key and their time.
SELECT r.*,
       concat(CASE WHEN country_region = 'US' AND province_state IS NOT NULL
                   THEN concat(fips, '|', admin2) ELSE '|' END,
              '|', province_state, '|', country_region) AS place_key,
       CASE WHEN last_update IS NULL THEN last_update_ts ELSE parsed_time END AS report_time
FROM daily_reports r
LEFT JOIN ${normalize_update_times} t ON t.raw_text = r.last_update
WHERE country_region IS NOT NULL
