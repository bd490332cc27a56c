-- One row per review entry that has a review id.
SELECT * FROM (SELECT listing_id, unnest(reviews, recursive := true) FROM listings) WHERE review_id IS NOT NULL
