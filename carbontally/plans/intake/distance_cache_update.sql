WITH needed AS (
    SELECT ville_depart AS a, if(ville_destination = 'Compiègne', 'Paris', ville_destination) AS b
    FROM trip_feed
    WHERE transport = 'Avion'
    UNION
    SELECT ville_depart, ville_destination
    FROM trip_feed
    WHERE transport IN ('Train', 'Taxi', 'Transports en commun') AND ville_depart <> ville_destination
),
city_pairs AS (SELECT least(a, b) AS from_city, greatest(a, b) AS to_city FROM needed WHERE a IS NOT NULL AND b IS NOT NULL)
SELECT from_city AS departure, to_city AS destination, geodesic_km AS distance_km
FROM $city_distances
WHERE stored_km IS NULL AND geodesic_km IS NOT NULL
