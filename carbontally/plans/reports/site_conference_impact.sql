-- uses: trip_star
SELECT sum(ges) AS ges FROM trip_star WHERE (annee, mois, type_mission, ville) = (2024, 7, 'Conférence', 'LOSANGELES')
