-- uses: known_cities
-- The stored and the geodesic distance of each of city_pairs (from_city, to_city).
WITH point_pairs AS (
    SELECT from_city, to_city, a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
    FROM (SELECT DISTINCT from_city, to_city FROM city_pairs WHERE from_city IS NOT NULL AND to_city IS NOT NULL)
    LEFT JOIN known_cities AS a ON a.city = from_city
    LEFT JOIN known_cities AS b ON b.city = to_city
),
stored AS (
    SELECT from_city, to_city, arg_min(distance_km, row_no) AS stored_km, min(row_no) AS stored_row
    FROM (SELECT departure AS from_city, destination AS to_city, distance_km, row_no FROM distances_cache
          UNION ALL
          SELECT destination, departure, distance_km, row_no FROM distances_cache)
    GROUP BY ALL
)
SELECT from_city, to_city, stored_km, stored_row, km AS geodesic_km, coalesce(stored_km, km) AS route_km
FROM point_pairs
LEFT JOIN stored USING (from_city, to_city)
LEFT JOIN $geodesics USING (lat1, lon1, lat2, lon2)
