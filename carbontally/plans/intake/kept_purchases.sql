-- uses: timed_purchases
WITH records AS (SELECT * FROM timed_purchases)
SELECT * FROM $strictly_kept
