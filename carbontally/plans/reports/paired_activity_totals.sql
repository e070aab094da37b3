-- uses: employee_footprint, all_facts
-- Forms every pair of one employee's trips and purchases, which the library avoids.
WITH paired AS (
    SELECT id_personnel, e.ville, e.fonction_personnel, e.ges,
           count(*) AS pairs, sum(coalesce(t.ges, 0) + coalesce(p.ges, 0)) AS paired_ges
    FROM employee_footprint AS e
    LEFT JOIN (SELECT * FROM all_facts WHERE feed = 'trip') AS t USING (id_personnel)
    LEFT JOIN (SELECT * FROM all_facts WHERE feed = 'purchase') AS p USING (id_personnel)
    GROUP BY ALL
),
totals AS (
    SELECT grouped_by, label, sum(pairs)::BIGINT AS pairs, sum(paired_ges) AS paired_ges, sum(ges) AS ges
    FROM (SELECT 'job' AS grouped_by, fonction_personnel AS label, * FROM paired
          UNION ALL
          SELECT 'site', ville, * FROM paired)
    GROUP BY ALL
)
SELECT *, row_number() OVER (PARTITION BY grouped_by ORDER BY round(paired_ges, 9) DESC, label)::INT AS paired_rank
FROM totals
