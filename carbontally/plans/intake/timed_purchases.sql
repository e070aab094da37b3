WITH records AS (SELECT *, date_achat AS local_text FROM purchase_feed)
SELECT * FROM $timed_records
