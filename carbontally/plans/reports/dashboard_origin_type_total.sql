-- uses: dashboard_trip_table
SELECT ville_depart, type_mission, sum(ges) AS ges
FROM dashboard_trip_table
WHERE (annee, mois, ville_depart, type_mission) = (2024, 7, 'LOS ANGELES', 'Conférence')
GROUP BY ALL
