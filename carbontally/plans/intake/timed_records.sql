-- uses: offices
-- Adds status, paris_time and keydate to records (site, local_text, ...).
-- The status counts the nearby instants at which the site's clocks show that time.
WITH parsed AS (
    SELECT records.*,
           coalesce(zone, 'UTC') AS site_zone,
           CASE WHEN regexp_full_match(local_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                     AND local_text NOT LIKE '0000%'
                THEN try_cast(local_text AS TIMESTAMP) END AS wall,
           timezone(site_zone, wall) AS instant
    FROM records LEFT JOIN offices USING (site)
)
SELECT * EXCLUDE (site_zone, wall, instant),
       CASE (timezone(site_zone, instant - INTERVAL 1 HOUR) = wall)::INT
            + (timezone(site_zone, instant) = wall)::INT
            + (timezone(site_zone, instant + INTERVAL 1 HOUR) = wall)::INT
            WHEN 0 THEN 'skipped' WHEN 1 THEN 'ok' WHEN 2 THEN 'ambiguous' ELSE 'malformed' END AS status,
       CASE WHEN status = 'ok' THEN timezone('Europe/Paris', instant) END AS paris_time,
       strftime(paris_time, '%Y%m%d')::INT AS keydate
FROM parsed
