-- uses: site_configs, dump_coverage, backup_files
WITH sites AS (
    SELECT server, site_dir,
           nullif(regexp_extract(content, 'define\( *''DB_NAME'' *, *''([^''\n]*)''', 1), '')
               AS db_name
    FROM site_configs
), judged AS (
    SELECT s.*,
           CASE WHEN s.db_name IS NULL THEN 'NO_NAME' WHEN state IS NOT NULL THEN state
                WHEN EXISTS (SELECT 1 FROM db_catalog c
                             WHERE c.server = s.server AND c.db_name = s.db_name) THEN 'SKIPPED'
                WHEN s.server IN (SELECT server FROM db_catalog WHERE db_name <> '')
                    THEN 'NOT_LISTED'
                ELSE 'NO_LISTING' END AS db_state,
           (SELECT max(b.mtime) FROM backup_files b
            WHERE b.server = s.server AND b.size_bytes > 0
              AND b.mtime <= TIMESTAMPTZ '2026-04-20 00:00:00+00'
              AND starts_with(site_dir || '/', '/var/www/vhosts/' || vhost || '/')) AS backup_mtime
    FROM sites s LEFT JOIN dump_coverage USING (server, db_name)
)
SELECT *, db_state = 'FRESH' AND backup_mtime IS NOT NULL AS recoverable FROM judged
