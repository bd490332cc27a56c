SELECT row_number() OVER (ORDER BY max(recovered) DESC, max(deaths) DESC, country_region)::INTEGER AS rank_no,
       country_region, max(deaths) AS max_deaths, max(recovered) AS max_recovered
FROM daily_reports
WHERE season IN ('winter2020', 'spring2020') AND deaths > 1500
GROUP BY country_region
QUALIFY rank_no <= 10
