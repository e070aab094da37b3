-- uses: staff_dimension, activity
SELECT id_personnel, s.ville, s.fonction_personnel,
       count(*) FILTER (feed = 'trip') AS trips,
       count(*) FILTER (feed = 'purchase') AS purchases,
       coalesce(sum(ges) FILTER (feed = 'trip'), 0) AS trip_ges,
       coalesce(sum(ges) FILTER (feed = 'purchase'), 0) AS equipment_ges,
       coalesce(sum(ges), 0) AS ges
FROM staff_dimension AS s LEFT JOIN activity USING (id_personnel)
GROUP BY ALL
