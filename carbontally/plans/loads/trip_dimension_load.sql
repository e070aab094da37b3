-- uses: kept_trips
WITH trips AS (SELECT * FROM kept_trips WHERE id_mission IS NOT NULL)
SELECT id_mission, type_mission, ville_depart, pays_depart, ville_destination, pays_destination, transport,
       aller_retour, ges
FROM $priced_trips
WHERE ges IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY id_mission
    ORDER BY file_date, type_mission, ville_depart, pays_depart, ville_destination, pays_destination, transport,
             aller_retour) = 1
