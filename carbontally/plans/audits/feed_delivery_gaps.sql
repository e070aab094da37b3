-- uses: offices
WITH files AS (
    SELECT 'trip' AS feed, site, file_date FROM trip_feed UNION SELECT 'purchase', site, file_date FROM purchase_feed
),
feed_days AS (
    SELECT feed, unnest(generate_series(min(file_date), max(file_date), INTERVAL 1 DAY))::DATE AS file_date
    FROM files
    GROUP BY feed
),
missing AS (
    SELECT feed, unnest((SELECT list(site) FROM offices)) AS site, file_date FROM feed_days
    EXCEPT
    SELECT * FROM files
)
SELECT feed, site, min(file_date) AS first_day, max(file_date) AS last_day, count(*)::INT AS days
FROM (SELECT *, file_date - row_number() OVER (PARTITION BY feed, site ORDER BY file_date)::INT AS run FROM missing)
GROUP BY feed, site, run
