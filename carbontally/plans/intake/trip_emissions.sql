WITH trips AS (SELECT id_mission, ville_depart, ville_destination, transport, aller_retour FROM trip_feed)
SELECT * FROM $priced_trips
