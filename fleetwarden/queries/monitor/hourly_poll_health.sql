-- uses: setting_status
SELECT server, to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour_start,
       count(*) AS n_polls, count(reject_reason) AS n_rejected, count(DISTINCT domain) AS n_domains,
       count(DISTINCT domain) FILTER (status = 'disabled') AS n_disabled_domains
FROM setting_status GROUP BY server, hour_start
