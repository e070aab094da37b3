-- uses: trip_star
SELECT avg(2024 - year(dt_naiss)) AS mean_age
FROM trip_star
WHERE keydate BETWEEN 20240701 AND 20240930 AND type_mission = 'Formation'
