SELECT row_number() OVER (ORDER BY round(avg(case_fatality_ratio), 10) DESC, country_region)::INTEGER AS rank_no,
       country_region, avg(case_fatality_ratio) AS avg_case_fatality_ratio, avg(active) AS avg_active
FROM daily_reports
WHERE season = 'spring2021' AND case_fatality_ratio >= 3.5 AND active > 0
GROUP BY country_region
QUALIFY rank_no <= 10
