SELECT id, fips, admin2, city, coalesce(patched_state, new_state) AS state, new_country AS country,
       latitude, longitude, coalesce(patched_key, combined_key) AS combined_key
FROM ${expanded_locations}
