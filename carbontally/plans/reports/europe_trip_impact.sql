-- uses: trip_star
SELECT sum(ges) AS ges
FROM trip_star
WHERE (annee, mois) = (2024, 7) AND list_has_any([pays_depart, pays_destination], ['Allemagne', 'England', 'France'])
