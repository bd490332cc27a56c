WITH entries AS ${review_entries}, edges (src, edge_type, dst) AS (
    SELECT 'Host:' || host_id, 'HOSTS', 'Listing:' || listing_id FROM listings
    UNION SELECT 'Listing:' || listing_id, 'IN_NEIGHBORHOOD', 'Neighborhood:' || neighborhood_id FROM listings
    UNION SELECT 'Listing:' || listing_id, 'HAS', 'Amenity:' || unnest(amenities) FROM listings
    UNION SELECT 'Review:' || review_id, 'REVIEWS', 'Listing:' || listing_id FROM entries
    UNION SELECT 'User:' || user_id, 'WROTE', 'Review:' || review_id FROM entries
)
SELECT * FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL
