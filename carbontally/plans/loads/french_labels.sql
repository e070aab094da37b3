-- Every accepted spelling of the job titles and trip types, with its French label.
SELECT field, unnest([french, english, german]) AS spelling, french
FROM (VALUES ('job', 'Cadre', 'Business Executive', 'Führungskraft'),
             ('job', 'DRH', 'HRD', 'Personalleiter'),
             ('job', 'Economiste', 'Economist', 'Ökonom'),
             ('job', 'Ingénieur Data', 'Data Engineer', 'Dateningenieur'),
             ('job', 'Ingénieur Informaticien', 'Computer Engineer', 'Computeringenieur'),
             ('trip_type', 'Conférence', 'Conference', 'Konferenz'),
             ('trip_type', 'Développement', 'Development', 'Entwicklung'),
             ('trip_type', 'Formation', 'Vocational Training', 'Schulung'),
             ('trip_type', 'Rencontre entreprises', 'Business Meeting', 'Geschäftstreffen'),
             ('trip_type', 'Réunion', 'Team Meeting', 'Meeting')) AS labels (field, french, english, german)
