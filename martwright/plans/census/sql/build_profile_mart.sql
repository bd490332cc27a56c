SELECT DISTINCT 'US' AS country, area, profile, category, subcategory, subcategory2, label, estimate,
       error_margin, "percent", error_margin_percent
FROM ${classified_lines}
WHERE pruned_by IS NULL
