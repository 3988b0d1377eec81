-- uses: site_verdicts
SELECT server, count(site_dir) AS n_sites,
       count(*) FILTER (has_plugin) AS n_with_plugin,
       count(*) FILTER (has_backdoor) AS n_with_backdoor,
       count(*) FILTER (compromised) AS n_compromised,
       CASE WHEN n_compromised > 0 THEN 'CRITICAL' WHEN n_with_backdoor > 0 THEN 'WARNING'
            WHEN n_with_plugin > 0 THEN 'INFO' WHEN n_sites = 0 THEN 'NO_SITES'
            ELSE 'CLEAN' END AS level
FROM fleet_servers LEFT JOIN site_verdicts USING (server)
GROUP BY server
