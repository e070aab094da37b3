-- uses: purchase_star
SELECT ville, type_materiel,
       row_number() OVER (PARTITION BY ville, type_materiel ORDER BY round(ges, 6) DESC, modele)::INT AS place,
       modele, purchases, ges
FROM (SELECT ville, type_materiel, modele, count(*) AS purchases, sum(ges) AS ges
      FROM purchase_star
      WHERE ville IS NOT NULL
      GROUP BY ALL)
QUALIFY place <= 3
