-- uses: config_indicators, php_files
WITH configs AS (
    SELECT *, list_distinct([nullif(regexp_replace(l, '\r$', ''), '')
                             FOR l IN string_split(content, chr(10))]) AS lines
    FROM php_files WHERE name = 'wp-config.php' AND content IS NOT NULL
), copies AS (
    SELECT server, regexp_extract(folder, '(?s)^(.*)/', 1) AS site_dir,
           path AS copy_path, lines AS old
    FROM configs
    WHERE regexp_matches(folder, '/backup[^/]*$') AND mtime < TIMESTAMPTZ '2026-04-06 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY server, site_dir ORDER BY mtime DESC, path) = 1
)
SELECT server, site_dir, copy_path,
       if(old IS NULL, NULL, len([l FOR l IN live IF NOT list_contains(old, l)])) AS n_added,
       if(live IS NULL, NULL, len([l FOR l IN old IF NOT list_contains(live, l)])) AS n_removed
FROM (SELECT DISTINCT server, site_dir FROM config_indicators)
LEFT JOIN (SELECT server, folder AS site_dir, lines AS live FROM configs) USING (server, site_dir)
LEFT JOIN copies USING (server, site_dir)
