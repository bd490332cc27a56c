SELECT row_number() OVER (ORDER BY max(active) DESC, country_region)::INTEGER AS rank_no,
       country_region, max(active) AS max_active
FROM daily_reports
WHERE season IN ('summer2020', 'fall2020') AND country_region IN ('US', 'India')
GROUP BY country_region
