SELECT city, latitude, longitude, source
FROM (SELECT city, latitude, longitude, row_no, 'cache' AS source FROM coordinates_cache
      UNION ALL
      SELECT city, latitude, longitude, row_no, 'gazetteer' FROM gazetteer)
QUALIFY row_number() OVER (PARTITION BY city ORDER BY source, row_no) = 1
