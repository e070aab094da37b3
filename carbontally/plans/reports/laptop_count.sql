-- uses: purchase_star
SELECT count(DISTINCT id_materielinfo) AS laptops
FROM purchase_star
WHERE keydate BETWEEN 20240501 AND 20241031 AND contains(type_materiel, 'PC portable')
