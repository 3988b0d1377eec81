-- uses: affected_plugins, distinct_entries
SELECT p.server, site_dir, slug,
       m.path IS NOT NULL AS has_module, c.path IS NOT NULL AS has_class_file
FROM affected_plugins p
LEFT JOIN distinct_entries m
    ON m.server = p.server AND m.path = plugin_dir || '/wpos-analytics' AND m.kind = 'dir'
LEFT JOIN distinct_entries c
    ON c.server = p.server AND c.path = m.path || '/class-anylc-admin.php' AND c.kind = 'file'
