-- uses: equipment_fact_load, equipment_dimension_load, staff_dimension
SELECT id_materielinfo, id_personnel, keydate, strptime(keydate::VARCHAR, '%Y%m%d')::DATE AS date_paris,
       year(date_paris)::INT AS annee, month(date_paris)::INT AS mois, type_materiel, modele, ges, ville,
       fonction_personnel
FROM equipment_fact_load
JOIN equipment_dimension_load USING (id_materielinfo)
LEFT JOIN staff_dimension USING (id_personnel)
