WITH grid AS (
    SELECT country_region, unnest((SELECT list(DISTINCT season) FROM daily_reports)) AS season
    FROM (SELECT DISTINCT country_region FROM daily_reports WHERE country_region IS NOT NULL)
)
SELECT country_region, season, count(file_date) AS report_rows
FROM grid LEFT JOIN daily_reports USING (country_region, season)
GROUP BY ALL
