-- uses: kept_trips
SELECT id_mission, id_personnel, type_mission, ville_depart, pays_depart, ville_destination, pays_destination,
       transport, aller_retour, site, file_date, paris_time
FROM kept_trips
