-- uses: french_labels
SELECT labels.field, site, raw_label,
       CASE labels.field
           WHEN 'job' THEN french
           WHEN 'trip_type' THEN coalesce(french, 'Autre')
           ELSE if(raw_label IN ('Avion', 'Taxi', 'Train', 'Transports en commun'), raw_label, NULL)
       END AS canonical,
       count(*) AS row_count
FROM (SELECT 'job' AS field, site, fonction_personnel AS raw_label FROM staff
      UNION ALL SELECT 'trip_type', site, type_mission FROM trip_feed
      UNION ALL SELECT 'mode', site, transport FROM trip_feed) AS labels
LEFT JOIN french_labels ON french_labels.field = labels.field AND spelling = raw_label
GROUP BY ALL
