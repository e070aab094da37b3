-- uses: french_labels
SELECT id_personnel, nom_personnel, prenom_personnel, french AS fonction_personnel, dt_naiss, site AS ville
FROM staff LEFT JOIN french_labels ON field = 'job' AND spelling = fonction_personnel
