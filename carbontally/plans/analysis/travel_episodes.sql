-- uses: trip_star
WITH marked AS (
    SELECT *, coalesce(date_paris - lag(date_paris) OVER (PARTITION BY id_personnel ORDER BY date_paris) > 3, TRUE) AS opens
    FROM trip_star
    WHERE id_personnel IS NOT NULL
)
SELECT id_personnel, min(date_paris) AS first_day, max(date_paris) AS last_day, count(*) AS trips,
       count(DISTINCT ville_destination) AS destinations, sum(ges) AS ges
FROM (SELECT *, sum(opens::INT) OVER (PARTITION BY id_personnel ORDER BY date_paris) AS episode FROM marked)
GROUP BY id_personnel, episode
HAVING count(*) >= 2
