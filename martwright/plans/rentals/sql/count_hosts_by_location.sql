SELECT host_location, count(*) AS host_count
FROM (SELECT min(host_location) AS host_location FROM listings WHERE host_id IS NOT NULL GROUP BY host_id)
GROUP BY host_location
