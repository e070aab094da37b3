WITH ends AS (
    SELECT city, country, count(*) AS mentions
    FROM (SELECT ville_depart AS city, pays_depart AS country FROM trip_feed
          UNION ALL
          SELECT ville_destination, pays_destination FROM trip_feed)
    GROUP BY ALL
),
point_pairs AS (
    SELECT ends.city, ends.country, a.row_no AS name_row, b.row_no AS country_row, mentions,
           a.latitude AS lat1, a.longitude AS lon1, b.latitude AS lat2, b.longitude AS lon2
    FROM ends
    JOIN (SELECT * FROM gazetteer QUALIFY row_no = min(row_no) OVER (PARTITION BY city)) AS a ON a.city = ends.city
    JOIN (SELECT * FROM gazetteer QUALIFY row_no = min(row_no) OVER (PARTITION BY city, country)) AS b
      ON b.city = ends.city AND b.country = ends.country
    WHERE a.row_no <> b.row_no
)
SELECT city, country, name_row, country_row, mentions, km AS offset_km
FROM point_pairs JOIN $geodesics USING (lat1, lon1, lat2, lon2)
