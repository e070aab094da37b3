-- uses: employee_footprint
SELECT * FROM (SELECT fonction_personnel, sum(ges) AS ges FROM employee_footprint GROUP BY ALL)
ORDER BY round(ges, 9) DESC, fonction_personnel
LIMIT 1
