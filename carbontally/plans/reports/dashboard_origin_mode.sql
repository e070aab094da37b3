-- uses: dashboard_trip_table
SELECT ville_depart, mois, transport, sum(ges) AS ges
FROM dashboard_trip_table
WHERE annee = 2024 AND ville_depart IS NOT NULL AND transport IS NOT NULL
GROUP BY ALL
