SELECT row_number() OVER (ORDER BY count(DISTINCT listing_id) DESC, name)::INTEGER AS rank_no, name,
       count(DISTINCT listing_id) AS frequency
FROM (SELECT listing_id, unnest(amenities) AS name FROM listings)
WHERE name IS NOT NULL
GROUP BY name
QUALIFY rank_no <= 5
