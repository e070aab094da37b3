-- uses: trip_star
WITH short_flights AS (
    WITH trips AS (SELECT * EXCLUDE (ges) FROM trip_star WHERE annee = 2024 AND ville IS NOT NULL AND transport = 'Avion')
    SELECT * FROM $priced_trips WHERE distance_km + 95 < 1000
),
trips AS (
    SELECT ville, ville_depart, ville_destination, aller_retour, 'Train' AS transport, ges AS by_air FROM short_flights
)
SELECT ville, count(*) AS flights, sum(by_air) AS flight_ges, sum(ges) AS rail_ges, sum(by_air - ges) AS saved_ges
FROM $priced_trips
WHERE ges IS NOT NULL
GROUP BY ville
