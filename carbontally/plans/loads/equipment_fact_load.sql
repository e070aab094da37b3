-- uses: kept_purchases
SELECT DISTINCT id_materielinfo, id_personnel, keydate FROM kept_purchases WHERE id_materielinfo IS NOT NULL
