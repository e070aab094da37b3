-- uses: kept_trips, kept_purchases
SELECT keydate, date_paris, year(date_paris)::INT AS annee, month(date_paris)::INT AS mois, day(date_paris)::INT AS jour,
       isodow(date_paris)::INT - 1 AS jour_semaine, dayname(date_paris) AS nom_jour, quarter(date_paris)::INT AS trimestre
FROM (SELECT keydate, paris_time::DATE AS date_paris FROM kept_trips
      UNION
      SELECT keydate, paris_time::DATE FROM kept_purchases)
