-- uses: kept_purchases
SELECT id_materielinfo, id_personnel, type_materiel, modele, site, file_date, paris_time FROM kept_purchases
