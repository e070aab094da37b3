-- uses: activity
SELECT ville, annee, quarter(date_paris)::INT AS trimestre,
       count(*) FILTER (feed = 'trip') AS trips, count(*) FILTER (feed = 'purchase') AS purchases,
       count(DISTINCT id_personnel) AS employees, sum(ges) AS ges
FROM activity
WHERE ville IS NOT NULL
GROUP BY ALL
