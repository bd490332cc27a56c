-- The nodes of the listing graph with their properties.
WITH entries AS ${review_entries}, nodes AS (
    SELECT 'Listing' AS label, listing_id::VARCHAR AS raw_id, listing_id, name, property_type, price,
           availability_365, bedrooms
    FROM listings
    UNION ALL BY NAME
    SELECT 'Host' AS label, host_id::VARCHAR AS raw_id, host_id, min(host_location) AS location
    FROM listings GROUP BY host_id
    UNION ALL BY NAME
    SELECT 'Neighborhood' AS label, neighborhood_id AS raw_id, neighborhood_id, min(neighborhood_name) AS name
    FROM listings GROUP BY neighborhood_id
    UNION ALL BY NAME
    SELECT DISTINCT 'Amenity' AS label, name AS raw_id, name FROM (SELECT unnest(amenities) AS name FROM listings)
    UNION ALL BY NAME
    SELECT DISTINCT 'Review' AS label, review_id::VARCHAR AS raw_id, review_id FROM entries
    UNION ALL BY NAME
    SELECT 'User' AS label, user_id::VARCHAR AS raw_id, user_id, min(user_name) AS name
    FROM entries GROUP BY user_id
)
SELECT label || ':' || raw_id AS node_id, * EXCLUDE (raw_id) FROM nodes WHERE raw_id IS NOT NULL
