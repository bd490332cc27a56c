WITH documents AS ${nest_app_documents}, copies AS ${nest_category_documents}
SELECT 'apps' AS collection, count(*) AS doc_count FROM documents
UNION ALL SELECT 'apps/pricing_plans', coalesce(sum(len(pricing_plans)), 0)::BIGINT FROM documents
UNION ALL SELECT 'apps/key_benefits', coalesce(sum(len(key_benefits)), 0)::BIGINT FROM documents
UNION ALL SELECT 'apps/reviews', coalesce(sum(review_docs), 0)::BIGINT FROM documents
UNION ALL SELECT 'categories', count(DISTINCT category_id) FROM copies
UNION ALL SELECT 'categories/apps', count(*) FROM copies
UNION ALL SELECT 'all_apps', count(*) + (SELECT count(*) FROM documents) FROM copies
