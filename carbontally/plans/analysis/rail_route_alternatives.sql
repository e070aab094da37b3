-- uses: rail_links, offices
WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM rail_links),
reached (office_city, city, rail_km) USING KEY (office_city, city) AS (
    SELECT office_city, office_city, 0e0 FROM offices
    UNION ALL
    SELECT reached.office_city, next_city, min(reached.rail_km + distance_km)
    FROM reached
    JOIN links USING (city)
    LEFT JOIN recurring.reached AS known ON known.office_city = reached.office_city AND known.city = next_city
    WHERE known.rail_km IS NULL OR reached.rail_km + distance_km < known.rail_km
    GROUP BY ALL
)
SELECT office_city, city, rail_km, count(transport) AS flights
FROM reached LEFT JOIN trip_feed ON transport = 'Avion' AND ville_depart = office_city AND ville_destination = city
WHERE city <> office_city
GROUP BY ALL
