WITH city_pairs AS (SELECT ville_depart AS from_city, ville_destination AS to_city FROM trip_feed)
SELECT from_city AS ville_depart, to_city AS ville_destination, route_km AS distance_km,
       CASE WHEN stored_km IS NOT NULL THEN 'cache' WHEN route_km IS NOT NULL THEN 'computed' ELSE 'unknown' END AS source
FROM $city_distances
