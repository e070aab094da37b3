-- uses: purchase_star
SELECT ville, strftime(date_trunc('month', date_paris) + to_months(age::INT), '%Y-%m') AS periode,
       coalesce(sum(ges) FILTER (age = 0), 0) AS purchased_ges, sum(ges / 48) AS ges
FROM (SELECT ville, date_paris, ges, unnest(range(48)) AS age FROM purchase_star WHERE ville IS NOT NULL)
GROUP BY ville, periode
