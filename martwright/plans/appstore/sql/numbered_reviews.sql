-- The review documents, without their generated ids.
SELECT *, row_number() OVER (PARTITION BY app_id, author, rating, posted_at) AS copy_no
FROM app_reviews
WHERE app_id IN (SELECT id FROM apps)
