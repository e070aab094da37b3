-- uses: offices
-- The timed records that a strict load keeps.
SELECT *
FROM records
WHERE site IN (SELECT site FROM offices)
QUALIFY bool_and(status = 'ok') OVER (PARTITION BY site, file_date) AND paris_time::DATE = file_date
