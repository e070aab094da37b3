-- uses: trip_fact_load, trip_type_restatement, staff_dimension
SELECT id_mission, id_personnel, keydate, strptime(keydate::VARCHAR, '%Y%m%d')::DATE AS date_paris,
       year(date_paris)::INT AS annee, month(date_paris)::INT AS mois, type_mission, ville_depart, pays_depart,
       ville_destination, pays_destination, transport, aller_retour, ges, ville, fonction_personnel, dt_naiss
FROM trip_fact_load
JOIN trip_type_restatement USING (id_mission)
LEFT JOIN staff_dimension USING (id_personnel)
