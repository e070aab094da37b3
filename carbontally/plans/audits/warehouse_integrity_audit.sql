-- uses: all_facts
SELECT feed, printf('%04d-%02d', keydate // 10000, keydate // 100 % 100) AS periode, count(*) AS facts,
       count(*) FILTER (ges IS NULL) AS unpriced,
       count(*) FILTER (ges = 0) AS zero_priced,
       count(*) FILTER (id_personnel IS NULL) AS no_employee,
       count(*) FILTER (id_personnel IS NOT NULL AND site IS NULL) AS unknown_employee,
       count(*) FILTER (same_id > 1) AS shared_id
FROM (SELECT *, count(*) OVER (PARTITION BY feed, record_id) AS same_id FROM all_facts)
LEFT JOIN staff USING (id_personnel)
GROUP BY ALL
