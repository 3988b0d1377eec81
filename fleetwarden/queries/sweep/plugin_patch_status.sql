-- uses: affected_plugins, php_files
SELECT p.server, site_dir, slug,
       nullif(regexp_extract(content, 'Version:[ \t]*([0-9]+(\.[0-9]+)*)', 1), '') AS version,
       string_split(version || '.0.0.0', '.')::DOUBLE[] >= [2, 6, 9, 1]::DOUBLE[] AS is_patched,
       contains(content, 'wpos_analytics_anl')
           OR contains(content, 'Plugin Wpos Analytics Data Starts') AS has_loader
FROM affected_plugins p
LEFT JOIN php_files f ON f.server = p.server AND path = plugin_dir || '/' || slug || '.php'
