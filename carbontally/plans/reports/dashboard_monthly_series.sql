-- uses: dashboard_trip_table
SELECT number::INT AS mois, coalesce(sum(ges), 0) AS ges
FROM range(1, 13) AS months (number) LEFT JOIN dashboard_trip_table ON annee = 2024 AND mois = number
GROUP BY number
