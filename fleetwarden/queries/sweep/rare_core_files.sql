-- uses: discover_sites, php_files
WITH core AS (
    SELECT server, site_dir, substr(path, length(site_dir) + 2) AS rel_path, content
    FROM discover_sites JOIN php_files USING (server)
    WHERE content IS NOT NULL AND name <> 'wp-config.php'
      AND (folder = site_dir OR starts_with(path, site_dir || '/wp-admin/')
           OR starts_with(path, site_dir || '/wp-includes/'))
)
SELECT server, site_dir, rel_path,
       count(*) OVER (PARTITION BY rel_path, content) AS n_same,
       count(*) OVER (PARTITION BY rel_path) AS n_sites
FROM core QUALIFY n_same * 10 <= n_sites
