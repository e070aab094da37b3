-- uses: timed_trips, offices
SELECT * FROM timed_trips WHERE site IN (SELECT site FROM offices) AND status = 'ok' AND id_mission IS NOT NULL
