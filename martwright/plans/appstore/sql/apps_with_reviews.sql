SELECT a.id AS app_id, title, r.app_id IS NOT NULL AS reviewed, author, r.rating AS review_rating, posted_at
FROM apps a LEFT JOIN app_reviews r ON r.app_id = a.id
