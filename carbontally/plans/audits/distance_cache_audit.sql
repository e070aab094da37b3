WITH city_pairs AS (SELECT departure AS from_city, destination AS to_city FROM distances_cache)
SELECT row_no, distance_km AS stored_km, geodesic_km, row_no = stored_row AS effective,
       CASE WHEN geodesic_km IS NULL THEN 'unresolved'
            WHEN abs(distance_km - geodesic_km) > 0.01 * geodesic_km THEN 'stale'
            ELSE 'ok' END AS verdict,
       coalesce(uses, 0) AS trips
FROM distances_cache
JOIN $city_distances ON from_city = departure AND to_city = destination
LEFT JOIN (SELECT list_sort([ville_depart, ville_destination]) AS cities, count(*) AS uses FROM trip_feed GROUP BY ALL)
       ON cities = list_sort([departure, destination])
