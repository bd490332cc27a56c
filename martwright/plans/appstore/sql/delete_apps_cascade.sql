WITH fates AS (
    SELECT table_name, coalesce(reviews_count = 0, false) AS gone, app_id IS NOT NULL AND id IS NULL AS unknown
    FROM ${app_rows} r LEFT JOIN apps ON id = app_id
)
SELECT table_name, count(gone) AS rows_before, count(*) FILTER (gone AND table_name <> 'reviews') AS deleted,
       rows_before - deleted AS rows_after,
       count(*) FILTER ("unknown" OR gone AND table_name = 'reviews') AS orphans_after
FROM unnest([
    'apps', 'pricing_plans', 'apps_categories', 'key_benefits', 'pricing_plan_features', 'reviews'
]) names (table_name)
LEFT JOIN fates USING (table_name)
GROUP BY table_name
