SELECT ville_depart, ville_destination, count(*) AS trips
FROM trip_feed
WHERE ville_depart IS NOT NULL AND ville_destination IS NOT NULL
GROUP BY ville_depart, ville_destination
QUALIFY count(*) * 200 >= sum(count(*)) OVER ()
