-- uses: backup_files
SELECT server, count(*) FILTER (age_days > 365) AS n_expired,
       coalesce(sum(size_bytes) FILTER (age_days > 365), 0)::BIGINT AS freed_bytes,
       count(path) - n_expired AS n_kept,
       CASE WHEN n_expired > 0 THEN 'EXPIRED'
            WHEN server IN (SELECT server FROM file_entries WHERE regexp_matches(
                path || '/', '^/var/www/vhosts/[^./][^/]*/wordpress-backups/'))
            THEN 'NOTHING_EXPIRED'
            ELSE 'NO_BACKUP_DIRS' END AS outcome
FROM fleet_servers LEFT JOIN backup_files USING (server)
GROUP BY server
