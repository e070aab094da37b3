-- uses: employee_footprint
WITH deciles AS (
    SELECT decile, count(*) AS employees, sum(ges) AS ges, max(ges) AS highest_ges
    FROM (SELECT ges, ((row_number() OVER (ORDER BY ges DESC, id_personnel) - 1) * 10 // count(*) OVER () + 1)::INT AS decile
          FROM employee_footprint)
    GROUP BY decile
)
SELECT *, ges / nullif(sum(ges) OVER (), 0) AS share,
       sum(ges) OVER (ORDER BY decile) / nullif(sum(ges) OVER (), 0) AS cumulative_share
FROM deciles
