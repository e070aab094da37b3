-- uses: employee_footprint
SELECT ville, fonction_personnel, count(*) AS headcount, count(*) FILTER (trips + purchases > 0) AS active,
       sum(ges) AS ges, sum(ges) / count(*) AS ges_per_head, median(ges) AS median_ges
FROM employee_footprint
GROUP BY ALL
