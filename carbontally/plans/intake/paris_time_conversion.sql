-- uses: timed_trips, timed_purchases
SELECT 'trip' AS feed, id_mission AS record_id, site, local_text, status, paris_time, keydate FROM timed_trips
UNION ALL
SELECT 'purchase', id_materielinfo, site, local_text, status, paris_time, keydate FROM timed_purchases
