-- uses: trip_star
SELECT row_number() OVER (ORDER BY round(ges, 9) DESC, ville_destination)::INT AS place, *
FROM (SELECT ville_depart, ville_destination, ville_depart || ' → ' || ville_destination AS trajet, sum(ges) AS ges
      FROM trip_star
      WHERE ville IS NOT NULL AND ville_depart = 'Paris'
      GROUP BY ALL)
QUALIFY place <= 5
