-- uses: dashboard_trip_table
SELECT *, row_number() OVER (PARTITION BY field ORDER BY choice)::INT AS place
FROM (SELECT 'ville_depart' AS field, ville_depart AS choice FROM dashboard_trip_table
      UNION SELECT 'transport', transport FROM dashboard_trip_table
      UNION SELECT 'type_mission', type_mission FROM dashboard_trip_table)
WHERE choice IS NOT NULL
