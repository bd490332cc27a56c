-- One row for each row of the store, with its table and its app.
SELECT 'apps' AS table_name, id AS app_id FROM apps
UNION ALL SELECT 'pricing_plans', app_id FROM pricing_plans
UNION ALL SELECT 'reviews', app_id FROM app_reviews
UNION ALL SELECT source_table, app_id FROM app_details
