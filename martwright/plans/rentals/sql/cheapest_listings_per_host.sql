SELECT host_id, row_number() OVER (PARTITION BY host_id ORDER BY price, listing_id)::INTEGER AS rank_no,
       listing_id, name, property_type, price, availability_365
FROM listings
WHERE host_id IS NOT NULL
QUALIFY rank_no <= 10
