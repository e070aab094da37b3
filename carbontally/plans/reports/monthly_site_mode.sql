-- uses: trip_star
SELECT annee, mois, ville, transport, strftime(date_paris, '%Y-%m') AS periode, sum(ges) AS ges
FROM trip_star
WHERE ville IS NOT NULL
GROUP BY ALL
