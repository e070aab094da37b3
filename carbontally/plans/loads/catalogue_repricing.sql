-- uses: equipment_dimension_load
WITH purchases AS (SELECT * EXCLUDE (ges) FROM equipment_dimension_load),
repriced AS (
    SELECT id_materielinfo, type_materiel, modele, ges AS old_ges,
           CASE basis
               WHEN 'model' THEN (SELECT arg_max(impact, row_no) FROM equipment_catalogue AS c WHERE c.modele = p.modele)
               WHEN 'type_default' THEN (SELECT arg_max(impact, row_no) FROM equipment_catalogue AS c
                                         WHERE c.modele = 'modèle par défaut' AND c.type_materiel = p.type_materiel)
           END / 1000 AS new_ges
    FROM $priced_purchases AS p
)
SELECT * FROM repriced WHERE new_ges <> old_ges
