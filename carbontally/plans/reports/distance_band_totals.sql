-- uses: trip_star
WITH trips AS (SELECT * EXCLUDE (ges) FROM trip_star)
SELECT annee, transport,
       CASE transport
           WHEN 'Avion' THEN CASE WHEN distance_km IS NULL THEN 'unknown'
                                  WHEN distance_km + 95 < 1000 THEN 'short'
                                  WHEN distance_km + 95 < 3500 THEN 'medium'
                                  ELSE 'long' END
           WHEN 'Train' THEN if(distance_km < 200, 'short', 'long')
           ELSE 'all'
       END AS band,
       count(*) AS trips, sum(distance_km * if(aller_retour = 'oui', 2, 1)) AS travelled_km, sum(ges) AS ges
FROM $priced_trips
GROUP BY ALL
