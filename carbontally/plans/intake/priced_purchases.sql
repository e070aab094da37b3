-- Adds basis and ges to purchases.
WITH models AS (
    SELECT * FROM equipment_catalogue QUALIFY row_number() OVER (PARTITION BY modele ORDER BY row_no) = 1
),
defaults AS (
    SELECT * FROM equipment_catalogue
    WHERE modele = 'modèle par défaut'
    QUALIFY row_number() OVER (PARTITION BY type_materiel ORDER BY row_no) = 1
)
SELECT p.*,
       CASE WHEN p.modele <> 'modèle par défaut' AND NOT regexp_full_match(p.modele, '[\t-\r\x85\pZ]*')
            THEN if(m.row_no IS NULL, 'unknown', 'model')
            ELSE if(d.row_no IS NULL, 'mean', 'type_default') END AS basis,
       CASE basis WHEN 'model' THEN m.impact
                  WHEN 'type_default' THEN d.impact
                  WHEN 'mean' THEN (SELECT avg(impact) FROM equipment_catalogue) END / 1000 AS ges
FROM purchases AS p
LEFT JOIN models AS m ON m.modele = p.modele
LEFT JOIN defaults AS d ON d.type_materiel = p.type_materiel
