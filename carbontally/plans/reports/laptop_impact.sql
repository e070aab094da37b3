-- uses: purchase_star
SELECT sum(ges) AS ges
FROM purchase_star
WHERE keydate BETWEEN 20240501 AND 20241031 AND contains(type_materiel, 'PC portable')
