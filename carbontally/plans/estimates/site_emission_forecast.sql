-- uses: site_days
WITH days AS (SELECT *, date_paris - DATE '2024-01-01' AS x, dayname(date_paris) AS weekday FROM site_days),
weekdays AS (
    SELECT ville, weekday, avg(x) AS mean_x, avg(ges) AS mean_ges, regr_sxy(ges, x) AS sxy, regr_sxx(ges, x) AS sxx
    FROM days
    WHERE year(date_paris) = 2024
    GROUP BY ALL
),
slopes AS (SELECT ville, sum(sxy) / sum(sxx) AS slope FROM weekdays GROUP BY ville)
SELECT ville, date_paris, greatest(mean_ges + slope * (x - mean_x), 0) AS forecast_ges, ges AS actual_ges
FROM days JOIN weekdays USING (ville, weekday) JOIN slopes USING (ville)
WHERE year(date_paris) = 2025
