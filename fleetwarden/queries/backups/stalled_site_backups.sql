WITH entries AS (
    SELECT *, split_part(path, '/', 5) AS vhost FROM file_entries
    WHERE regexp_matches(path || '/', '^/var/www/vhosts/[^./][^/]*/wordpress-backups/')
), days AS (
    SELECT server, vhost, (mtime AT TIME ZONE 'UTC')::DATE AS day, max(mtime) AS latest FROM entries
    WHERE kind = 'file' AND len(string_split(path, '/')) > 6 AND size_bytes > 0
      AND mtime <= TIMESTAMPTZ '2026-04-20 00:00:00+00'
    GROUP BY ALL
), rhythms AS (
    SELECT server, vhost, count(*) AS n, max(day) AS last_day, max(latest) AS last_backup,
           CASE WHEN n >= 3 THEN quantile_disc(gap, 0.5) END AS usual_days
    FROM (SELECT *, day - lag(day) OVER (PARTITION BY server, vhost ORDER BY day) AS gap FROM days)
    GROUP BY server, vhost
)
SELECT server, vhost, coalesce(n, 0) AS n_days, usual_days, last_backup,
       last_backup + to_hours(366 * 24) AS expires_at,
       CASE WHEN n IS NULL THEN 'NONE' WHEN usual_days IS NULL THEN 'UNKNOWN'
            WHEN DATE '2026-04-20' - last_day > 2 * usual_days THEN 'STALLED'
            ELSE 'RUNNING' END AS state
FROM (SELECT DISTINCT server, vhost FROM entries) LEFT JOIN rhythms USING (server, vhost)
