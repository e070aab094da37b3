-- Adds distance_km and ges to trips.
WITH city_pairs AS (
    SELECT *, ville_depart AS from_city,
           if(transport = 'Avion' AND ville_destination = 'Compiègne', 'Paris', ville_destination) AS to_city
    FROM trips
),
measured AS (
    SELECT city_pairs.* EXCLUDE (from_city, to_city),
           CASE WHEN transport = 'Avion' THEN route_km
                WHEN transport IN ('Train', 'Taxi', 'Transports en commun')
                THEN if(ville_depart = ville_destination, 5, route_km) END AS d
    FROM city_pairs LEFT JOIN $city_distances USING (from_city, to_city)
)
SELECT * EXCLUDE (d), d AS distance_km,
       CASE transport
           WHEN 'Avion'
           THEN coalesce((d + 95) * CASE WHEN d + 95 < 1000 THEN 0.2586 WHEN d + 95 < 3500 THEN 0.1875 ELSE 0.152 END, 0)
           WHEN 'Taxi' THEN d * 1.2 * 2 * 0.2156
           WHEN 'Train' THEN d * 1.2 * if(d < 200, 0.018, 0.0033)
           WHEN 'Transports en commun' THEN d * 4.4 / 3 * 0.047
       END * if(aller_retour = 'oui', 2, 1) / 1000 AS ges
FROM measured
