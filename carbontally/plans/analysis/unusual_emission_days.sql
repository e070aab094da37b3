-- uses: site_running_footprint
WITH centred AS (
    SELECT ville, date_paris, ges, median(ges) OVER (PARTITION BY ville, dayname(date_paris)) AS median_ges
    FROM site_running_footprint
)
SELECT * EXCLUDE (spread), 0.6745 * (ges - median_ges) / spread AS score
FROM (SELECT *, median(abs(ges - median_ges)) OVER (PARTITION BY ville, dayname(date_paris)) AS spread FROM centred)
WHERE spread > 0 AND score > 3.5
