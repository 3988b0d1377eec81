-- uses: site_configs, php_files, affected_plugins, backdoor_modules, config_indicators
-- uses: dropper_files, c2_references
WITH found AS (
    SELECT server, site_dir, 'plugins' AS check_name FROM affected_plugins
    UNION ALL SELECT server, site_dir, 'dropper' FROM dropper_files
    UNION ALL SELECT server, site_dir, 'config' FROM config_indicators
    UNION ALL SELECT server, site_dir, 'c2' FROM c2_references
), unread AS (
    SELECT server, site_dir, 'config' AS check_name, true AS is_unread FROM site_configs
    WHERE kind <> 'file' OR size_bytes IS NULL OR content IS NULL
    UNION
    SELECT s.server, site_dir, 'c2', true
    FROM site_configs s
    JOIN php_files f ON f.server = s.server AND starts_with(f.path, site_dir || '/')
    WHERE f.content IS NULL AND NOT contains(f.path, '/wp-content/plugins/')
)
SELECT server, site_dir, check_name, '' AS slug,
       CASE WHEN n > 0 THEN 'FOUND' WHEN is_unread THEN 'UNREAD' ELSE 'ABSENT' END AS outcome,
       coalesce(n, 0) AS n_found,
       CASE check_name
           WHEN 'plugins' THEN (SELECT count(DISTINCT pattern) FROM threat_list WHERE kind = 'slug')
           WHEN 'c2' THEN (SELECT count(DISTINCT pattern) FROM threat_list WHERE kind = 'c2_domain')
       END AS n_searched
FROM (SELECT server, site_dir, unnest(['plugins', 'dropper', 'config', 'c2']) AS check_name
      FROM site_configs)
LEFT JOIN (SELECT *, count(*) AS n FROM found GROUP BY ALL) USING (server, site_dir, check_name)
LEFT JOIN unread USING (server, site_dir, check_name)
UNION ALL
SELECT server, site_dir, 'module', slug, if(has_module, 'FOUND', 'ABSENT'), has_module::BIGINT, NULL
FROM backdoor_modules
