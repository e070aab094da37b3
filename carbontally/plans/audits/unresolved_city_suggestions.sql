-- uses: city_coordinates
-- Compares each name with every place of a similar length. DuckDB counts edits in bytes, so the
-- characters of each pair are first mapped to single bytes.
WITH unresolved AS (
    SELECT city, lower(trim(city, ' ')) AS sought, count(*) AS mentions
    FROM (SELECT unnest([ville_depart, ville_destination]) AS city FROM trip_feed)
    WHERE city IN (SELECT city FROM city_coordinates WHERE source = 'unresolved')
    GROUP BY city
),
places AS (SELECT row_no, city AS suggestion, lower(trim(city, ' ')) AS known FROM gazetteer),
near AS MATERIALIZED (
    SELECT *, regexp_replace(sought || known, '[[:ascii:]]', '', 'g') AS wide
    FROM unresolved JOIN places ON length(known) BETWEEN length(sought) - 2 AND length(sought) + 2
    WHERE levenshtein(sought, known) <= 2 + strlen(sought) - length(sought) + strlen(known) - length(known)
),
best AS (
    SELECT city, suggestion,
           levenshtein(translate(sought, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                       translate(known, wide, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'))::INT AS edits
    FROM near
    WHERE edits <= 2
    QUALIFY row_number() OVER (PARTITION BY city ORDER BY edits, row_no) = 1
)
SELECT city, mentions, suggestion, edits FROM unresolved LEFT JOIN best USING (city)
