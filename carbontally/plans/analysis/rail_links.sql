-- uses: route_distances
WITH travelled AS (
    SELECT * FROM route_distances
    SEMI JOIN (SELECT * FROM trip_feed WHERE transport = 'Train') USING (ville_depart, ville_destination)
    WHERE ville_depart <> ville_destination AND distance_km IS NOT NULL
)
SELECT ville_depart AS city, ville_destination AS next_city, distance_km FROM travelled
UNION ALL
SELECT ville_destination, ville_depart, distance_km FROM travelled
