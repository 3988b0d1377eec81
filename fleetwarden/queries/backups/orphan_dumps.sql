-- uses: dump_files, catalogued_databases
WITH kept AS (SELECT * FROM catalogued_databases WHERE platform = 'windows' OR NOT is_system)
SELECT server, path, stem AS db_name, size_bytes
FROM dump_files ANTI JOIN kept USING (server, compared_as)
WHERE server IN (SELECT server FROM kept)
  AND if(platform = 'windows', compared_as <> 'db_list', NOT starts_with(stem || '.', '.'))
