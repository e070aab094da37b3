-- uses: trip_star
SELECT *
FROM (SELECT fonction_personnel, sum(ges) AS ges
      FROM trip_star
      WHERE ville IS NOT NULL AND keydate BETWEEN 20240501 AND 20241031 AND type_mission = 'Conférence'
      GROUP BY ALL)
ORDER BY round(ges, 9) DESC, fonction_personnel
LIMIT 1
