-- uses: activity
SELECT annee, mois, strftime(date_paris, '%Y-%m') AS periode,
       coalesce(sum(ges) FILTER (feed = 'trip'), 0) AS trip_ges,
       coalesce(sum(ges) FILTER (feed = 'purchase'), 0) AS equipment_ges,
       sum(ges) AS ges
FROM activity
GROUP BY ALL
