-- uses: dashboard_trip_table
SELECT *
FROM (SELECT ville_destination, sum(ges) AS ges
      FROM dashboard_trip_table
      WHERE keydate BETWEEN 20240501 AND 20241031 AND ville_destination IS NOT NULL
      GROUP BY ALL)
ORDER BY round(ges, 9) DESC, ville_destination
LIMIT 1
