-- uses: timed_trips, timed_purchases, offices
WITH trips AS (SELECT * FROM timed_trips),
purchases AS (SELECT * FROM timed_purchases),
outcomes AS (
    SELECT feed, site, ges,
           CASE WHEN site NOT IN (SELECT site FROM offices) THEN 'unknown_site'
                WHEN status <> 'ok' THEN 'bad_time'
                WHEN bool_or(status <> 'ok') OVER (PARTITION BY feed, site, file_date) THEN 'file_discarded'
                WHEN paris_time::DATE <> file_date THEN 'other_day'
                WHEN record_id IS NULL THEN 'no_id'
                WHEN ges IS NULL THEN 'unpriced'
                ELSE 'kept' END AS outcome
    FROM (SELECT 'trip' AS feed, id_mission AS record_id, site, file_date, status, paris_time, ges FROM $priced_trips
          UNION ALL
          SELECT 'purchase', id_materielinfo, site, file_date, status, paris_time, ges FROM $priced_purchases)
)
SELECT feed, site, outcome, count(*) AS row_count, coalesce(sum(ges), 0) AS ges FROM outcomes GROUP BY ALL
