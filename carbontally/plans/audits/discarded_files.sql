-- uses: timed_trips, timed_purchases, offices
SELECT feed, site, file_date, min(status) FILTER (status <> 'ok') AS reason,
       count(*) AS data_lines, count(*) FILTER (status <> 'ok') AS bad_lines
FROM (SELECT 'trip' AS feed, site, file_date, status FROM timed_trips
      UNION ALL
      SELECT 'purchase', site, file_date, status FROM timed_purchases)
WHERE site IN (SELECT site FROM offices)
GROUP BY ALL
HAVING bad_lines > 0
