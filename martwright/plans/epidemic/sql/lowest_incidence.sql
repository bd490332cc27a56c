SELECT row_number() OVER (ORDER BY round(avg(incident_rate), 10), country_region)::INTEGER AS rank_no,
       country_region, avg(incident_rate) AS avg_incident_rate
FROM daily_reports
WHERE season IN ('winter2020', 'spring2020') AND incident_rate > 0
GROUP BY country_region
QUALIFY rank_no <= 10
