-- uses: known_cities
SELECT city, latitude, longitude, coalesce(source, 'unresolved') AS source
FROM (SELECT ville_depart AS city FROM trip_feed UNION SELECT ville_destination FROM trip_feed)
LEFT JOIN known_cities USING (city)
WHERE city IS NOT NULL
