-- The files below a vhost's backup folder, with their age in whole days.
SELECT DISTINCT server, path, split_part(path, '/', 5) AS vhost, size_bytes, mtime,
       (epoch_us(TIMESTAMPTZ '2026-04-20 00:00:00+00') - epoch_us(mtime)) // 86400000000 AS age_days
FROM file_entries
WHERE kind = 'file' AND regexp_matches(path, '^/var/www/vhosts/[^./][^/]*/wordpress-backups/')
