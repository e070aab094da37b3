-- uses: activity
SELECT grouping(feed, ville, fonction_personnel, mois)::INT AS rolled_up, feed, ville, fonction_personnel, mois,
       count(*) AS facts, count(DISTINCT id_personnel) AS employees, sum(ges) AS ges
FROM activity
WHERE annee = 2024 AND ville IS NOT NULL
GROUP BY CUBE (feed, ville, fonction_personnel, mois)
HAVING count(*) > 0
