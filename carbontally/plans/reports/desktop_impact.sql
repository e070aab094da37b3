-- uses: purchase_star
SELECT sum(ges) AS ges
FROM purchase_star
WHERE keydate BETWEEN 20240501 AND 20240930 AND contains(type_materiel, 'PC fixe sans ecran')
  AND fonction_personnel = 'Ingénieur Data' AND ville IN ('NEWYORK', 'PARIS')
