WITH plans AS (
    SELECT p.*, coalesce((
        SELECT list(feature ORDER BY detail_no) FROM app_details d
        WHERE source_table = 'pricing_plan_features' AND d.pricing_plan_id = p.id AND d.app_id = p.app_id
    ), []) AS features
    FROM pricing_plans p
)
SELECT a.*,
       coalesce((
           SELECT list({id: p.id, title: p.title, price: price, features: features} ORDER BY p.id)
           FROM plans p WHERE p.app_id = a.id
       ), []) AS pricing_plans,
       coalesce((
           SELECT list({title: d.title, description: description} ORDER BY detail_no)
           FROM app_details d WHERE source_table = 'key_benefits' AND d.app_id = a.id
       ), []) AS key_benefits,
       (SELECT count(*) FROM app_reviews r WHERE r.app_id = a.id) AS review_docs
FROM apps a
