-- Every path from a user through a review to a listing.
WITH entries AS ${review_entries}
SELECT DISTINCT w.user_id, u.user_name, w.review_id, r.listing_id
FROM entries w
JOIN entries r USING (review_id)
JOIN (SELECT user_id, min(user_name) AS user_name FROM entries GROUP BY user_id) u ON u.user_id = w.user_id
