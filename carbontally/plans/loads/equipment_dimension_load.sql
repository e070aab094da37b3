-- uses: kept_purchases
WITH purchases AS (SELECT * FROM kept_purchases WHERE id_materielinfo IS NOT NULL)
SELECT id_materielinfo, type_materiel, modele, ges
FROM $priced_purchases
WHERE ges IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id_materielinfo ORDER BY file_date, type_materiel, modele) = 1
