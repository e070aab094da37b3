-- uses: trip_star, purchase_star
SELECT 'trip' AS feed, id_personnel, ville, fonction_personnel, date_paris, annee, mois, ges FROM trip_star
UNION ALL
SELECT 'purchase', id_personnel, ville, fonction_personnel, date_paris, annee, mois, ges FROM purchase_star
