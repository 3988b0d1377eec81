-- uses: discover_sites, sweep_evidence
SELECT server, site_dir,
       count(*) FILTER (indicator = 'plugin') > 0 AS has_plugin,
       count(*) FILTER (indicator = 'module') > 0 AS has_backdoor,
       count(indicator) FILTER (slug IS NULL) > 0 AS compromised,
       CASE WHEN compromised THEN 'ACTIVELY COMPROMISED' WHEN has_backdoor THEN 'BACKDOOR PRESENT'
            WHEN has_plugin THEN 'AFFECTED PLUGIN DETECTED' ELSE 'CLEAN' END AS verdict
FROM discover_sites LEFT JOIN sweep_evidence USING (server, site_dir)
GROUP BY server, site_dir
