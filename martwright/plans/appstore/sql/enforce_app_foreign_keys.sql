WITH uses AS (
    SELECT table_name AS child_table, 'app_id' AS child_column, app_id AS key,
           app_id IN (SELECT id FROM apps) AS found
    FROM ${app_rows}
    UNION ALL
    SELECT source_table, 'category_id', category_id,
           category_id IN (SELECT category_id FROM app_details WHERE source_table = 'categories')
    FROM app_details
    UNION ALL
    SELECT source_table, 'pricing_plan_id', pricing_plan_id, pricing_plan_id IN (SELECT id FROM pricing_plans)
    FROM app_details
)
SELECT child_table, child_column, parent_table, count(uses.child_table) AS child_rows,
       count(key) FILTER (found IS NOT TRUE) AS violations,
       count(DISTINCT key) FILTER (found IS NOT TRUE) AS missing_keys, violations = 0 AS passed
FROM (VALUES
    ('apps_categories', 'app_id', 'apps'),
    ('apps_categories', 'category_id', 'categories'),
    ('key_benefits', 'app_id', 'apps'),
    ('pricing_plan_features', 'app_id', 'apps'),
    ('pricing_plan_features', 'pricing_plan_id', 'pricing_plans'),
    ('reviews', 'app_id', 'apps')
) declared (child_table, child_column, parent_table)
LEFT JOIN uses USING (child_table, child_column)
GROUP BY child_table, child_column, parent_table
