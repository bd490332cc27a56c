SELECT row_number() OVER (ORDER BY round(avg(case_fatality_ratio), 10), country_region)::INTEGER AS rank_no,
       country_region, avg(case_fatality_ratio) AS avg_case_fatality_ratio
FROM (
    SELECT * FROM daily_reports WHERE season = 'fall2020'
    UNION ALL
    SELECT * FROM daily_reports WHERE season = 'summer2020' AND last_update_ts >= '2020-06-24'
)
WHERE case_fatality_ratio > 0
GROUP BY country_region
QUALIFY rank_no <= 10
