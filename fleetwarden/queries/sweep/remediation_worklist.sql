-- uses: config_indicators, dropper_files, c2_references, affected_plugins
-- uses: backdoor_modules, site_verdicts
WITH urgent AS (
    SELECT server, site_dir || '/wp-config.php' AS path, 'RESTORE_CONFIG' AS action, site_dir
    FROM config_indicators
    UNION ALL
    SELECT server, path, 'DELETE_DROPPER', site_dir FROM dropper_files
), steps AS (
    SELECT * FROM urgent
    UNION ALL
    SELECT server, path, 'INSPECT_FILE', site_dir
    FROM c2_references ANTI JOIN urgent USING (server, path)
    UNION ALL
    SELECT server, plugin_dir || if(has_module AND NOT compromised, '/wpos-analytics', ''),
           CASE WHEN compromised THEN 'REMOVE_PLUGIN' WHEN has_module THEN 'REMOVE_MODULE'
                ELSE 'CHECK_VERSION' END,
           site_dir
    FROM affected_plugins
    JOIN backdoor_modules USING (server, site_dir, slug)
    JOIN site_verdicts USING (server, site_dir)
)
SELECT server, path, action, arg_max(site_dir, length(site_dir)) AS site_dir
FROM steps GROUP BY server, path, action
