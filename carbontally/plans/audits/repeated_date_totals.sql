-- uses: all_facts
WITH date_rows AS (
    SELECT keydate, row_number() OVER (PARTITION BY keydate) AS copy FROM (SELECT DISTINCT feed, keydate FROM all_facts)
)
SELECT feed, strftime(strptime(keydate::VARCHAR, '%Y%m%d'), '%Y-%m') AS periode,
       count(DISTINCT keydate) FILTER (copy > 1) AS repeated_days,
       coalesce(sum(ges), 0) AS inflated_ges, coalesce(sum(ges) FILTER (copy = 1), 0) AS ges
FROM all_facts JOIN date_rows USING (keydate)
GROUP BY feed, periode
