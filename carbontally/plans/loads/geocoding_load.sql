-- uses: kept_trips, known_cities
WITH trips AS (SELECT *, if(file_date < DATE '2024-07-01', 1, 2) AS run_no FROM kept_trips WHERE id_mission IS NOT NULL),
stored_first AS (SELECT id_mission FROM $priced_trips WHERE run_no = 1 AND ges IS NOT NULL),
city_pairs AS (
    SELECT ville_depart AS from_city,
           if(transport = 'Avion' AND ville_destination = 'Compiègne', 'Paris', ville_destination) AS to_city, run_no
    FROM trips
    WHERE (run_no = 1 OR id_mission NOT IN (FROM stored_first))
      AND (transport = 'Avion' OR transport IN ('Train', 'Taxi', 'Transports en commun') AND ville_depart <> ville_destination)
),
missed AS (SELECT * FROM city_pairs JOIN $city_distances USING (from_city, to_city) WHERE stored_km IS NULL),
looked_up AS (
    SELECT from_city AS city, run_no FROM missed
    UNION ALL
    SELECT to_city, run_no FROM missed WHERE from_city IN (SELECT city FROM known_cities)
)
SELECT 'coordinates' AS lookup, city AS key_1, NULL::VARCHAR AS key_2, latitude AS value_1, longitude AS value_2,
       min(run_no) AS run_no
FROM looked_up JOIN known_cities USING (city) WHERE source = 'gazetteer' GROUP BY ALL
UNION ALL
SELECT 'distance', least(from_city, to_city), greatest(from_city, to_city), min(geodesic_km), NULL, min(run_no)
FROM missed WHERE geodesic_km IS NOT NULL GROUP BY ALL
