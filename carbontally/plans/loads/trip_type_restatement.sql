-- uses: trip_dimension_load, french_labels
SELECT trips.* REPLACE (coalesce(french, 'Autre') AS type_mission)
FROM trip_dimension_load AS trips LEFT JOIN french_labels ON field = 'trip_type' AND spelling = type_mission
