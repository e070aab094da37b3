WITH purchases AS (SELECT id_materielinfo, type_materiel, modele FROM purchase_feed)
SELECT * FROM $priced_purchases
