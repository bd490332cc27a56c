SELECT row_number() OVER (ORDER BY round(avg(case_fatality_ratio), 10), country_region)::INTEGER AS rank_no,
       country_region, avg(case_fatality_ratio) AS avg_case_fatality_ratio
FROM daily_reports
WHERE season IN ('winter2021', 'spring2021') AND case_fatality_ratio > 0
GROUP BY country_region
QUALIFY rank_no <= 5
