SELECT row_number() OVER (ORDER BY round(avg(case_fatality_ratio), 10) DESC, country_region)::INTEGER AS rank_no,
       country_region, avg(case_fatality_ratio) AS avg_case_fatality_ratio
FROM daily_reports
WHERE season = 'summer2020' AND incidence_rate >= 25
GROUP BY country_region
QUALIFY rank_no <= 15
