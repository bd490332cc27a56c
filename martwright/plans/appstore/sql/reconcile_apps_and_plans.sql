SELECT a.id AS app_id, p.id AS plan_id,
       CASE WHEN a.id IS NULL THEN 'plan_only' WHEN p.id IS NULL THEN 'app_only' ELSE 'matched' END AS status,
       a.title AS app_title, p.app_id AS plan_app_id, price
FROM apps a FULL JOIN pricing_plans p ON p.app_id = a.id
