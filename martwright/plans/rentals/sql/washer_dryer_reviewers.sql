SELECT row_number() OVER (ORDER BY user_name, user_id, review_id, listing_id)::INTEGER AS rank_no, *
FROM ${review_paths}
WHERE listing_id IN (SELECT listing_id FROM listings WHERE list_has_all(amenities, ['Washer', 'Dryer']))
QUALIFY rank_no <= 10
