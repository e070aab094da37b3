-- uses: date_dimension_load, trip_type_restatement, equipment_dimension_load, staff_dimension, all_facts
WITH cells AS (
    SELECT 'dates' AS table_name, [nom_jour] AS texts, 0 AS other_nulls, NULL::DOUBLE AS ges FROM date_dimension_load
    UNION ALL
    SELECT 'mission', [id_mission, type_mission, ville_depart, pays_depart, ville_destination, pays_destination,
                       transport, aller_retour], 0, ges
    FROM trip_type_restatement
    UNION ALL
    SELECT 'materiel', [id_materielinfo, type_materiel, modele], 0, ges FROM equipment_dimension_load
    UNION ALL
    SELECT 'personnel', [id_personnel, nom_personnel, prenom_personnel, fonction_personnel, ville],
           (dt_naiss IS NULL)::INT, NULL
    FROM staff_dimension
    UNION ALL
    SELECT if(feed = 'trip', 'faits_mission', 'faits_materiel'), [record_id, id_personnel], 0, NULL FROM all_facts
)
SELECT table_name, count(texts) AS row_count,
       coalesce(sum(len(texts) - list_count(texts) + other_nulls), 0)::BIGINT AS null_values,
       coalesce(sum(length(array_to_string(texts, ''))), 0)::BIGINT AS text_length,
       CASE WHEN table_name IN ('mission', 'materiel') THEN coalesce(sum(ges), 0) END AS ges
FROM (SELECT unnest(['dates', 'mission', 'materiel', 'personnel', 'faits_mission', 'faits_materiel']) AS table_name)
LEFT JOIN cells USING (table_name)
GROUP BY table_name
