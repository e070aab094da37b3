-- uses: trip_star
SELECT id_personnel, date_paris, ville_depart, ville_destination, count(DISTINCT id_mission) AS bookings,
       min(id_mission) AS first_id, sum(ges) AS ges, sum(ges) FILTER (place > 1) AS excess_ges,
       id_personnel IN (SELECT id_personnel FROM trip_star WHERE id_personnel || ville_destination IS NOT NULL
                        GROUP BY id_personnel, date_paris HAVING count(DISTINCT ville_depart) > 3) AS shared_account
FROM (SELECT *, row_number() OVER (PARTITION BY id_personnel, date_paris, ville_depart, ville_destination
                                   ORDER BY ges DESC) AS place
      FROM trip_star
      WHERE transport = 'Avion' AND id_personnel || ville_depart || ville_destination IS NOT NULL)
GROUP BY id_personnel, date_paris, ville_depart, ville_destination
HAVING bookings > 1
