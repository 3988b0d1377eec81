-- uses: site_verdicts, compliance_summary, latest_setting_state
WITH hosted AS (
    SELECT DISTINCT server, name AS domain, vhosts_root || '/' || name || '/' AS home,
           translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM panel_domains LEFT JOIN fleet_servers USING (server)
), last_audits AS (
    SELECT n_fail, translate(regexp_extract_all(target, '://([^/:?]*)', 1)[1],
                             'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host
    FROM compliance_summary WHERE reachable
    QUALIFY scan_id = max(scan_id) OVER (PARTITION BY target)
), swept AS (
    SELECT h.server, domain, host, count(site_dir) AS n_sites,
           arg_max(verdict, [compromised, has_backdoor, has_plugin]) AS verdict
    FROM hosted h
    LEFT JOIN site_verdicts v ON v.server = h.server AND starts_with(site_dir || '/', home)
    GROUP BY h.server, domain, host
)
SELECT server, domain, n_sites, verdict,
       (SELECT sum(n_fail)::BIGINT FROM last_audits a WHERE a.host = swept.host) AS n_fail,
       status AS setting
FROM swept LEFT JOIN latest_setting_state USING (server, domain)
