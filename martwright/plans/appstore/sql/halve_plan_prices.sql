SELECT id, app_id, title, CASE WHEN price > 0 THEN price / 2 ELSE price END AS price,
       coalesce(price > 0, false) AS updated
FROM pricing_plans
