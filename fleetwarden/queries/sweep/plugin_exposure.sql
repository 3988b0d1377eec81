-- uses: backdoor_modules, site_verdicts
SELECT slug, count(site_dir) AS n_sites, count(DISTINCT server) AS n_servers,
       count(*) FILTER (has_module) AS n_with_module,
       count(*) FILTER (compromised) AS n_compromised,
       n_compromised / nullif(n_sites, 0) AS compromised_share
FROM (SELECT DISTINCT pattern AS slug FROM threat_list WHERE kind = 'slug')
LEFT JOIN backdoor_modules USING (slug)
LEFT JOIN site_verdicts USING (server, site_dir)
GROUP BY slug
