-- uses: reachability, cookie_findings, js_cookie_findings, sourcebuster_findings, wpforms_findings
SELECT scan_id, target, 'no_cookies' AS rule, 'WARN' AS severity
FROM reachability
ANTI JOIN (SELECT * FROM cookie_findings WHERE rule = 'cookie_get') USING (scan_id, target)
WHERE reachable
UNION ALL
SELECT scan_id, target, 'no_client_cookies', 'WARN'
FROM reachability
ANTI JOIN js_cookie_findings USING (scan_id, target)
ANTI JOIN sourcebuster_findings USING (scan_id, target)
ANTI JOIN wpforms_findings USING (scan_id, target)
WHERE reachable
