-- uses: trip_star
SELECT annee, mois, strftime(date_paris, '%Y-%m') AS periode, sum(ges) AS ges FROM trip_star GROUP BY ALL
