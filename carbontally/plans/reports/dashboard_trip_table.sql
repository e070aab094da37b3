-- uses: trip_fact_load, trip_type_restatement
SELECT id_mission, id_personnel, keydate, keydate // 10000 AS annee, keydate // 100 % 100 AS mois,
       replace(type_mission, ' entreprises', ' Entreprises') AS type_mission,
       upper(replace(ville_depart, 'ß', 'ss')) AS ville_depart, pays_depart,
       upper(replace(ville_destination, 'ß', 'ss')) AS ville_destination, pays_destination,
       replace(transport, ' en commun', ' En Commun') AS transport, aller_retour, ges
FROM trip_fact_load LEFT JOIN trip_type_restatement USING (id_mission)
