-- uses: activity
SELECT ville, date_paris, coalesce(sum(ges), 0) AS ges
FROM (SELECT site AS ville, unnest(range(DATE '2024-01-01', DATE '2025-02-01', INTERVAL 1 DAY))::DATE AS date_paris
      FROM (SELECT DISTINCT site FROM staff))
LEFT JOIN activity USING (ville, date_paris)
GROUP BY ALL
