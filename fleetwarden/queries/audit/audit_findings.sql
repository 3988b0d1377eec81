-- All findings of the standard profile, without their advice.
-- uses: reachability, banner_findings, cookie_findings, sensitive_cache_findings
-- uses: public_cache_findings, security_header_findings, js_cookie_findings
-- uses: sourcebuster_findings, wpforms_findings, coverage_gaps
SELECT scan_id, target, rule, coalesce(path_ord, 0) AS path_ord, coalesce(ord, 0) AS ord,
       check_no, severity
FROM (
    SELECT *, 0 AS check_no FROM reachability
    UNION ALL BY NAME SELECT *, 1 AS check_no FROM banner_findings
    UNION ALL BY NAME SELECT *, 2 AS check_no FROM cookie_findings
    UNION ALL BY NAME SELECT *, 3 AS check_no FROM sensitive_cache_findings
    UNION ALL BY NAME SELECT *, 3 AS check_no FROM public_cache_findings
    UNION ALL BY NAME SELECT *, 4 AS check_no FROM security_header_findings
    UNION ALL BY NAME SELECT *, 5 AS check_no FROM js_cookie_findings
    UNION ALL BY NAME SELECT *, 5 AS check_no FROM sourcebuster_findings
    UNION ALL BY NAME SELECT *, 5 AS check_no FROM wpforms_findings
    UNION ALL BY NAME SELECT *, if(rule = 'no_cookies', 2, 5) AS check_no FROM coverage_gaps
)
