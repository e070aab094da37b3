-- uses: trip_star, offices
SELECT ville_depart, ville_destination, sum(ges) AS ges
FROM trip_star
WHERE (annee, mois) = (2024, 5)
  AND ville_depart IN (SELECT office_city FROM offices)
  AND ville_destination IN (SELECT office_city FROM offices)
GROUP BY ALL
