-- uses: dump_files, catalogued_databases
SELECT server, db_name, path, size_bytes, mtime,
       CASE WHEN path IS NULL THEN 'MISSING' WHEN size_bytes IS NULL OR mtime IS NULL THEN 'UNKNOWN'
            WHEN size_bytes = 0 THEN 'EMPTY'
            WHEN mtime < TIMESTAMPTZ '2026-04-19 00:00:00+00' THEN 'STALE' ELSE 'FRESH' END AS state
FROM catalogued_databases LEFT JOIN dump_files USING (server, compared_as)
WHERE NOT is_system
QUALIFY row_number() OVER (PARTITION BY server, db_name ORDER BY path) = 1
