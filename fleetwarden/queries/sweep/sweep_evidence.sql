-- uses: affected_plugins, backdoor_modules, signature_matches, config_indicators
-- uses: dropper_files, c2_references
WITH plugins AS (
    SELECT *, plugin_dir || '/wpos-analytics' AS module_dir
    FROM affected_plugins JOIN backdoor_modules USING (server, site_dir, slug)
)
SELECT server, site_dir, 'plugin' AS indicator, slug, NULL AS detail, plugin_dir AS path
FROM plugins
UNION ALL
SELECT server, site_dir, 'module', slug, NULL, module_dir FROM plugins WHERE has_module
UNION ALL
SELECT server, site_dir, 'class_file', slug, NULL, module_dir || '/class-anylc-admin.php'
FROM plugins WHERE has_class_file
UNION ALL
SELECT server, site_dir, 'signature', slug, signature, path FROM signature_matches
UNION ALL
SELECT server, site_dir, indicator, NULL, NULL, site_dir || '/wp-config.php' FROM config_indicators
UNION ALL
SELECT server, site_dir, 'dropper', NULL, NULL, path FROM dropper_files
UNION ALL
SELECT server, site_dir, 'c2_reference', NULL, NULL, path FROM c2_references
