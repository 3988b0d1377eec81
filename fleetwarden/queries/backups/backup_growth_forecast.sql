-- uses: backup_files
WITH points AS (
    SELECT *, (epoch_us(mtime) - epoch_us(TIMESTAMPTZ '2026-04-20 00:00:00+00')) / 86400e6 AS x
    FROM backup_files WHERE regexp_matches(path, '\.(tar\.gz|zip)$') AND size_bytes > 0
)
SELECT server, vhost, count(*) AS n_backups, regr_slope(size_bytes, x) AS bytes_per_day,
       avg(size_bytes) + bytes_per_day * (90 - avg(x)) AS forecast_bytes
FROM points WHERE x <= 0 GROUP BY server, vhost HAVING count(DISTINCT mtime) >= 3
