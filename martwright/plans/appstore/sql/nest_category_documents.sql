WITH titles AS (
    SELECT category_id, title AS category_title
    FROM app_details
    WHERE source_table = 'categories'
    QUALIFY row_number() OVER (PARTITION BY category_id ORDER BY detail_no DESC) = 1
)
SELECT category_id, app_id, category_title, 'categories/' || category_id || '/apps/' || app_id AS doc_path,
       apps.* EXCLUDE (id)
FROM (SELECT DISTINCT category_id, app_id FROM app_details WHERE source_table = 'apps_categories')
JOIN titles USING (category_id)
JOIN apps ON id = app_id
