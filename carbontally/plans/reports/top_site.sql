-- uses: employee_footprint
SELECT * FROM (SELECT ville, sum(ges) AS ges FROM employee_footprint GROUP BY ALL)
ORDER BY round(ges, 9) DESC, ville
LIMIT 1
