-- uses: discover_sites, php_files
SELECT s.server, site_dir, path, size_bytes, mtime
FROM discover_sites s
JOIN php_files f ON f.server = s.server AND path = site_dir || '/wp-comments-posts.php'
