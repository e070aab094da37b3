-- uses: trip_star
SELECT row_number() OVER (ORDER BY round(ges, 9) DESC, date_paris)::INT AS place, *
FROM (SELECT date_paris, sum(ges) AS ges FROM trip_star WHERE transport = 'Avion' GROUP BY ALL)
QUALIFY place <= 5
