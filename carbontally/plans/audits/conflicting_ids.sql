SELECT feed, record_id, count(DISTINCT details) AS versions, count(*) AS row_count,
       min(file_date) AS first_file_date, max(file_date) AS last_file_date
FROM (SELECT 'trip' AS feed, id_mission AS record_id, file_date,
             [type_mission, ville_depart, pays_depart, ville_destination, pays_destination, transport, aller_retour] AS details
      FROM trip_feed
      UNION ALL
      SELECT 'purchase', id_materielinfo, file_date, [type_materiel, modele] FROM purchase_feed)
WHERE record_id IS NOT NULL
GROUP BY ALL
HAVING versions >= 2
