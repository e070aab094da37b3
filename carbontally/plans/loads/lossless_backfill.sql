-- uses: usable_trips, usable_purchases
WITH trips AS (SELECT * FROM usable_trips),
purchases AS (SELECT * FROM usable_purchases),
facts AS (
    SELECT DISTINCT 'trip' AS feed, id_mission AS record_id, id_personnel, keydate,
           first_value(ges) OVER (
               PARTITION BY id_mission
               ORDER BY ges IS NULL, file_date, type_mission, ville_depart, pays_depart, ville_destination,
                        pays_destination, transport, aller_retour) AS stored_ges
    FROM $priced_trips
    UNION ALL
    SELECT DISTINCT 'purchase', id_materielinfo, id_personnel, keydate,
           first_value(ges) OVER (PARTITION BY id_materielinfo ORDER BY ges IS NULL, file_date, type_materiel, modele)
    FROM $priced_purchases
)
SELECT feed, keydate, count(*) AS facts, count(stored_ges) AS priced_facts, coalesce(sum(stored_ges), 0) AS ges
FROM facts
GROUP BY ALL
