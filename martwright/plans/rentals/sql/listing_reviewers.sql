SELECT listing_id,
       row_number() OVER (PARTITION BY listing_id ORDER BY user_name, user_id, review_id)::INTEGER AS rank_no,
       user_id, user_name, review_id
FROM ${review_paths}
QUALIFY rank_no <= 10
