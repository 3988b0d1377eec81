-- uses: site_configs, distinct_entries
SELECT s.server, site_dir, e.name AS slug, e.path AS plugin_dir
FROM site_configs s
JOIN distinct_entries e ON e.server = s.server AND e.folder = site_dir || '/wp-content/plugins'
WHERE e.kind = 'dir' AND e.name IN (SELECT pattern FROM threat_list WHERE kind = 'slug')
