SELECT row_number() OVER (ORDER BY avg(confirmed), country_region)::INTEGER AS rank_no,
       country_region, avg(confirmed) AS avg_confirmed
FROM daily_reports
WHERE season IN ('winter2021', 'spring2021') AND confirmed > 0 AND deaths = 0
GROUP BY country_region
QUALIFY rank_no <= 10
