-- uses: kept_trips
SELECT DISTINCT id_mission, id_personnel, keydate FROM kept_trips WHERE id_mission IS NOT NULL
