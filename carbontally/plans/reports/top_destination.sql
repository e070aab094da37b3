-- uses: trip_star
SELECT *
FROM (SELECT ville_destination, sum(ges) AS ges FROM trip_star WHERE keydate BETWEEN 20240501 AND 20241031 GROUP BY ALL)
ORDER BY round(ges, 9) DESC, ville_destination
LIMIT 1
