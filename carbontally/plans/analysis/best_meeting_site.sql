-- uses: trip_star, offices
WITH attendees AS (
    SELECT date_paris, ville_destination AS held_in, ville_depart, aller_retour, ges AS actual
    FROM trip_star
    WHERE type_mission = 'Réunion' AND ville_depart IS NOT NULL AND ville_destination IS NOT NULL
    QUALIFY count(DISTINCT ville_depart) OVER (PARTITION BY date_paris, ville_destination) >= 2
),
trips AS (
    SELECT *, unnest((SELECT list(office_city) FROM offices)) AS ville_destination, 'Avion' AS transport FROM attendees
),
cheapest AS (
    SELECT date_paris, held_in, ville_destination AS best_city, sum(if(ville_depart = ville_destination, 0, ges)) AS best_ges
    FROM $priced_trips
    GROUP BY date_paris, held_in, ville_destination
    HAVING bool_and(ville_depart = ville_destination OR distance_km IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY date_paris, held_in ORDER BY round(best_ges, 6), best_city) = 1
)
SELECT date_paris, held_in AS ville_destination, count(*) AS trips, sum(actual) AS ges, best_city, best_ges
FROM attendees LEFT JOIN cheapest USING (date_paris, held_in)
GROUP BY ALL
