-- uses: discover_sites, php_files
SELECT server, site_dir, path
FROM discover_sites JOIN php_files USING (server)
WHERE starts_with(path, site_dir || '/') AND NOT contains(path, '/wp-content/plugins/')
  AND EXISTS (SELECT 1 FROM threat_list t WHERE t.kind = 'c2_domain' AND contains(content, pattern))
