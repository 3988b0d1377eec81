-- The entry that makes each site one.
-- uses: distinct_entries
SELECT e.*, folder AS site_dir
FROM distinct_entries e JOIN fleet_servers USING (server)
WHERE name = 'wp-config.php' AND starts_with(path, vhosts_root || '/')
  AND len([n FOR n IN string_split(folder, '/')
           IF n IN ('wp-admin', 'wp-includes', '.cache', 'cache') OR starts_with(n, 'backup')]) = 0
