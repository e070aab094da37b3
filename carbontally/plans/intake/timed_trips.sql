WITH records AS (SELECT *, date_mission AS local_text FROM trip_feed)
SELECT * FROM $timed_records
