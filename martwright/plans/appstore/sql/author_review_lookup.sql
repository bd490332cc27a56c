SELECT app_id, title, developer, a.rating AS app_rating, author, r.rating AS review_rating, posted_at
FROM app_reviews r JOIN apps a ON a.id = r.app_id
WHERE author = 'Quenimoor Vinyl Barn' AND a.rating >= 5
