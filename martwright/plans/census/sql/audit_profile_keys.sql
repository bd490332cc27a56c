SELECT area, profile, count(*) AS row_count,
       count(DISTINCT (category, subcategory, subcategory2, label)) AS distinct_keys,
       count(*) - count(category) AS unclassified_rows, distinct_keys = row_count AS passed
FROM ${build_profile_mart}
GROUP BY area, profile
