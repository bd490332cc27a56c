SELECT row_number() OVER (ORDER BY avg(recovered) DESC, country_region, lat, long_)::INTEGER AS rank_no,
       country_region, lat, long_, avg(recovered) AS avg_recovered
FROM daily_reports
WHERE season = 'fall2020' AND incident_rate >= 2000
GROUP BY country_region, lat, long_
QUALIFY rank_no <= 10
