-- uses: backup_files
WITH judged AS (
    SELECT *, coalesce(age_days > days, false) AS expired
    FROM (SELECT *, unnest([30, 90, 180, 365]) AS days FROM backup_files)
)
SELECT server, days, count(*) FILTER (expired) AS n_expired,
       coalesce(sum(size_bytes) FILTER (expired), 0)::BIGINT AS freed_bytes,
       coalesce(sum(size_bytes) FILTER (NOT expired), 0)::BIGINT AS kept_bytes,
       count(DISTINCT vhost) - count(DISTINCT vhost) FILTER (NOT expired) AS n_vhosts_emptied
FROM judged GROUP BY server, days
