-- Each neighbourhood with its name and its number of listings.
SELECT neighborhood_id, min(neighborhood_name) AS neighborhood_name, count(*) AS listing_count
FROM listings
WHERE neighborhood_id IS NOT NULL
GROUP BY neighborhood_id
