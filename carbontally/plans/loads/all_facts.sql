-- uses: trip_fact_load, trip_dimension_load, equipment_fact_load, equipment_dimension_load
SELECT 'trip' AS feed, id_mission AS record_id, id_personnel, keydate, ges
FROM trip_fact_load LEFT JOIN trip_dimension_load USING (id_mission)
UNION ALL
SELECT 'purchase', id_materielinfo, id_personnel, keydate, ges
FROM equipment_fact_load LEFT JOIN equipment_dimension_load USING (id_materielinfo)
