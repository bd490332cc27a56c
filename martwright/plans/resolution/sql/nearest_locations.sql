WITH places AS (
    SELECT id, latitude, longitude FROM ${resolve_locations}
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180 AND (latitude <> 0 OR longitude <> 0)
), rates AS (
    SELECT location_id, arg_max(incident_rate, last_update) AS rate FROM ${resolve_entities}
    WHERE incident_rate IS NOT NULL
    GROUP BY location_id
), distances AS (
    SELECT a.id, b.id AS neighbor_id, 2 * 6371 * asin(sqrt(least(1,
               sin(radians(a.latitude - b.latitude) / 2) ^ 2
               + cos(radians(a.latitude)) * cos(radians(b.latitude)) * sin(radians(a.longitude - b.longitude) / 2) ^ 2
           ))) AS distance_km
    FROM places a JOIN places b ON a.id <> b.id
), nearest AS (
    SELECT id, min((round(distance_km, 6), neighbor_id, distance_km), 5) AS five FROM distances GROUP BY id
), ranked AS (
    SELECT id, generate_subscripts(five, 1)::INTEGER AS rank_no, unnest(five) AS near FROM nearest
)
SELECT id, rank_no, near[2] AS neighbor_id, near[3] AS distance_km, own.rate AS incident_rate,
       other.rate AS neighbor_incident_rate
FROM ranked LEFT JOIN rates own ON own.location_id = id LEFT JOIN rates other ON other.location_id = near[2]
