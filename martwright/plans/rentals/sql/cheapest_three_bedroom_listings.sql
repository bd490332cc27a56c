SELECT neighborhood_id, n.neighborhood_name,
       row_number() OVER (PARTITION BY neighborhood_id ORDER BY price, listing_id)::INTEGER AS rank_no,
       listing_id, name, property_type, price, availability_365
FROM listings JOIN ${neighborhoods} n USING (neighborhood_id)
WHERE bedrooms = 3
QUALIFY rank_no <= 5
