SELECT a.id AS app_id, a.title AS app_title, l.detail_no AS link_no, l.category_id, c.title AS category_title
FROM (SELECT * FROM app_details WHERE source_table = 'apps_categories') l
RIGHT JOIN apps a ON a.id = l.app_id
LEFT JOIN app_details c ON c.source_table = 'categories' AND c.category_id = l.category_id
