-- uses: distinct_entries, site_configs
WITH entries AS (
    SELECT server, path, kind, vhosts_root,
           CASE WHEN kind = 'dir' AND size_bytes IS NULL AND mtime IS NULL THEN 'FOLDER'
                WHEN kind = 'file' AND ends_with(name, '.php') AND content IS NULL THEN 'CONTENT'
                WHEN kind = 'file' AND (size_bytes IS NULL OR mtime IS NULL) THEN 'METADATA'
           END AS reason,
           regexp_matches(path || '/', '^/var/www/vhosts/[^./][^/]*/wordpress-backups/')
               AS is_backup
    FROM distinct_entries JOIN fleet_servers USING (server)
), places AS (
    SELECT server, 'entry' AS level, path, reason FROM entries WHERE reason IS NOT NULL
    UNION SELECT server, 'site', site_dir, NULL FROM site_configs
    UNION SELECT server, 'server', '', NULL FROM fleet_servers
    UNION SELECT server, 'vhost', vhosts_root || '/' || vhost, NULL
    FROM (SELECT *, split_part(path[length(vhosts_root) + 2:], '/', 1) AS vhost FROM entries)
    WHERE starts_with(path, vhosts_root || '/') AND vhost <> ''
)
SELECT p.server, level, p.path, p.reason, count(e.path) AS n_entries, count(e.reason) AS n_unread,
       count(e.reason) FILTER (is_backup) AS n_unread_backups,
       n_unread = 0 AND (level <> 'server'
                         OR count(*) FILTER (e.path = vhosts_root AND kind = 'dir') > 0) AS complete
FROM places p LEFT JOIN entries e
    ON e.server = p.server AND (level = 'server' OR starts_with(e.path || '/', p.path || '/'))
GROUP BY p.server, level, p.path, p.reason
