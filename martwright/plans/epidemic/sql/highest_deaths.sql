SELECT row_number() OVER (ORDER BY avg(deaths) DESC, country_region, lat, long_)::INTEGER AS rank_no,
       country_region, lat, long_, avg(deaths) AS avg_deaths
FROM daily_reports
WHERE season = 'spring2021' OR season = 'winter2021' AND last_update_ts >= '2021-01-21'
GROUP BY country_region, lat, long_
QUALIFY rank_no <= 15
