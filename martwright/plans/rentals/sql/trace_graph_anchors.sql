WITH reviewed AS (
    SELECT DISTINCT listing_id, review_id FROM ${review_entries}
), reached AS (
    SELECT 'host' AS anchor, * FROM listings WHERE host_id = (SELECT min(host_id) FROM listings)
    UNION ALL
    SELECT 'listing', * FROM listings WHERE listing_id = (
        SELECT listing_id FROM listings LEFT JOIN reviewed USING (listing_id)
        GROUP BY listing_id ORDER BY count(review_id) DESC, listing_id LIMIT 1
    )
    UNION ALL
    SELECT 'neighborhood', * FROM listings WHERE neighborhood_id IN (
        SELECT neighborhood_id FROM ${neighborhoods} QUALIFY neighborhood_name = min(neighborhood_name) OVER ()
    )
)
SELECT anchor, listing_id, name, property_type, price, availability_365, bedrooms, review_id, user_id, user_name
FROM reached LEFT JOIN reviewed USING (listing_id) LEFT JOIN ${review_paths} USING (listing_id, review_id)
