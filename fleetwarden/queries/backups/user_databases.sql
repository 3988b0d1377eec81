-- uses: catalogued_databases
SELECT server, db_name, platform FROM catalogued_databases WHERE NOT is_system
