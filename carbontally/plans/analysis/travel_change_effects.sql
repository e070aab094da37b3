-- uses: trip_star
WITH trips AS (SELECT *, mois > 6 AS later FROM trip_star WHERE annee = 2024 AND ville IS NOT NULL),
-- Each later trip priced at the earlier mean of its site, and at that of its site and mode.
repriced AS (
    SELECT *,
           coalesce(avg(ges) FILTER (NOT later) OVER (PARTITION BY ville), ges) AS by_site,
           coalesce(avg(ges) FILTER (NOT later) OVER (PARTITION BY ville, transport), ges) AS by_mode
    FROM trips
)
SELECT ville, sum(if(later, 0, ges)) AS first_half_ges, sum(if(later, ges, 0)) AS second_half_ges,
       sum(if(later, by_site, -ges)) AS volume_ges, sum(if(later, by_mode - by_site, 0)) AS mode_ges,
       sum(if(later, ges - by_mode, 0)) AS intensity_ges
FROM repriced
GROUP BY ville
