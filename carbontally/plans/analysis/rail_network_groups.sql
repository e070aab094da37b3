-- uses: rail_links
WITH RECURSIVE short_links AS MATERIALIZED (SELECT * FROM rail_links WHERE distance_km < 200),
labelled (city, group_city) USING KEY (city) AS (
    SELECT DISTINCT city, city FROM short_links
    UNION ALL
    SELECT next_city, min(labelled.group_city)
    FROM labelled JOIN short_links USING (city) JOIN recurring.labelled AS known ON known.city = next_city
    WHERE labelled.group_city < known.group_city
    GROUP BY next_city
)
SELECT *, count(*) OVER (PARTITION BY group_city) AS group_size FROM labelled
