-- uses: site_days
SELECT *,
       sum(ges) OVER (PARTITION BY ville ORDER BY date_paris RANGE INTERVAL 27 DAYS PRECEDING) AS ges_28_days,
       sum(ges) OVER (PARTITION BY ville ORDER BY date_paris) AS ges_year_to_date
FROM site_days
WHERE year(date_paris) = 2024
