-- The named databases of known servers, with the form in which their platform compares names.
SELECT DISTINCT server, db_name, platform,
       if(platform = 'windows',
          translate(db_name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
          db_name) AS compared_as,
       if(platform = 'windows',
          compared_as IN ('information_schema', 'performance_schema', 'phpmyadmin', 'mysql', 'sys'),
          starts_with(db_name, 'Database') OR db_name IN ('mysql', 'sys')
          OR regexp_matches(db_name, 'information_schema|performance_schema|phpmyadmin'))
           AS is_system
FROM db_catalog JOIN fleet_servers USING (server)
WHERE db_name <> ''
