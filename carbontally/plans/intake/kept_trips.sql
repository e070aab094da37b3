-- uses: timed_trips
WITH records AS (SELECT * FROM timed_trips)
SELECT * FROM $strictly_kept
