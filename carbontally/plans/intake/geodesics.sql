-- The WGS-84 distance of each of point_pairs (lat1, lon1, lat2, lon2), by another method than the
-- library's: bisection on the azimuth at the end farther from the equator, with the length and
-- longitude integrals expanded in powers of the sine.
WITH RECURSIVE ends AS (
    SELECT *,
           1 / 298.257223563e0 AS f,
           if(abs(lat1) >= abs(lat2), lat1, lat2) AS far,
           if(abs(lat1) >= abs(lat2), lat2, lat1) AS near,
           atan((1 - f) * tan(radians(-abs(far)))) AS b1,
           atan((1 - f) * tan(radians(if(far > 0, -near, near)))) AS b2,
           radians(180 - abs(180 - abs(lon1 - lon2))) AS wanted
    FROM (SELECT DISTINCT lat1, lon1, lat2, lon2 FROM point_pairs WHERE lat1 IS NOT NULL AND lat2 IS NOT NULL)
),
search AS (
    SELECT lat1, lon1, lat2, lon2, f, b1, b2, wanted, 1 AS step, pi() / 2 AS azimuth, 0e0 AS km FROM ends
    UNION ALL
    SELECT lat1, lon1, lat2, lon2, f, b1, b2, wanted, step + 1,
           azimuth + if(reached < wanted, 1, -1) * pi() / pow(2, step + 1),
           6378.137e0 * ((1 - f) * (i0 + k * i2 / 2 - k * k * i4 / 8 + pow(k, 3) * i6 / 16 - 5 * pow(k, 4) * i8 / 128)
                         + east * (wanted - reached))
    FROM (
        SELECT *,
               (i0 - s2 * c2 + s1 * c1) / 2 AS i2,
               (3 * i2 - pow(s2, 3) * c2 + pow(s1, 3) * c1) / 4 AS i4,
               (5 * i4 - pow(s2, 5) * c2 + pow(s1, 5) * c1) / 6 AS i6,
               (7 * i6 - pow(s2, 7) * c2 + pow(s1, 7) * c1) / 8 AS i8,
               turned - f * east * (i0 - q * k * i2 / 2 + (q / 8 + q * q / 4) * k * k * i4
                                    - (q / 16 + q * q / 8 + pow(q, 3) / 8) * pow(k, 3) * i6) AS reached
        FROM (
            SELECT *,
                   sin(azimuth) * cos(b1) AS east,
                   cos(azimuth) * cos(b1) AS north1,
                   sqrt(greatest(0, north1 * north1 + sin(b1 + b2) * sin(b1 - b2))) AS north2,
                   -atan2(abs(sin(b1)), north1) AS arc1,
                   atan2(sin(b2), north2) AS arc2,
                   atan2(east * sin(b2), north2) + atan2(east * abs(sin(b1)), north1) AS turned,
                   arc2 - arc1 AS i0,
                   sin(arc1) AS s1, cos(arc1) AS c1, sin(arc2) AS s2, cos(arc2) AS c2,
                   (1 - east * east) * f * (2 - f) / pow(1 - f, 2) AS k,
                   (1 - f) / (2 - f) AS q
            FROM search
            WHERE step < 40
        )
    )
)
SELECT lat1, lon1, lat2, lon2, if(lat1 = lat2 AND (wanted = 0 OR abs(lat1) = 90), 0, km) AS km
FROM search
WHERE step = 40
