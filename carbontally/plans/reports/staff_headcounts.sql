-- uses: staff_dimension
SELECT 'it_engineers_paris' AS question, count(*) AS headcount
FROM staff_dimension WHERE (fonction_personnel, ville) = ('Ingénieur Informaticien', 'PARIS')
UNION ALL
SELECT 'data_engineers_london', count(*)
FROM staff_dimension WHERE (fonction_personnel, ville) = ('Ingénieur Data', 'LONDON')
UNION ALL
SELECT 'executives', count(*)
FROM staff_dimension WHERE fonction_personnel = 'Cadre'
