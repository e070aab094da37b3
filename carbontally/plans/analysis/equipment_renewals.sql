-- uses: purchase_star
WITH compared AS (
    SELECT type_materiel, ges, date_paris - lag(date_paris) OVER bought AS gap,
           lag(id_materielinfo) OVER bought <> id_materielinfo AND gap <= 180 AS renewal
    FROM purchase_star
    WHERE id_personnel IS NOT NULL AND NOT regexp_full_match(type_materiel, '[\t-\r\x85\pZ]*')
    WINDOW bought AS (PARTITION BY id_personnel, type_materiel ORDER BY date_paris, id_materielinfo)
)
SELECT type_materiel, count(*) AS purchases, count(*) FILTER (renewal) AS renewals,
       coalesce(sum(ges) FILTER (renewal), 0) AS renewal_ges, avg(gap) FILTER (renewal) AS mean_gap_days
FROM compared
GROUP BY ALL
