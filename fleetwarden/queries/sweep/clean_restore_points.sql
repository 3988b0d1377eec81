-- uses: site_verdicts, backup_files
SELECT s.server, site_dir, count(path) AS n_candidates,
       first(path ORDER BY mtime DESC, path) AS backup_path,
       max(mtime) AS backup_mtime,
       backup_mtime <= TIMESTAMPTZ '2026-04-20 00:00:00+00' - INTERVAL (366 * 24) HOUR
           AS would_expire
FROM site_verdicts s
LEFT JOIN backup_files b
    ON b.server = s.server AND starts_with(site_dir || '/', '/var/www/vhosts/' || vhost || '/')
    AND size_bytes > 0 AND mtime < TIMESTAMPTZ '2026-04-06 00:00:00+00'
WHERE compromised
GROUP BY s.server, site_dir
