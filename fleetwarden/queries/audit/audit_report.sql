-- The entries of the reports, without their advice.
-- uses: audit_findings, audit_plan, judged_lines, judged_requests, response_summary
WITH banners AS (
    SELECT scan_id, target,
           CASE split_part(low, ':', 1) WHEN 'x-powered-by' THEN 'x_powered_by'
                WHEN 'server' THEN 'server' WHEN 'x-generator' THEN 'x_generator'
                WHEN 'x-aspnet-version' THEN 'aspnet_version'
                WHEN 'x-aspnetmvc-version' THEN 'aspnet_version' END AS rule,
           string_agg(line, chr(10) ORDER BY line_no) AS found, 'HIDE_BANNER' AS remedy
    FROM judged_lines WHERE method = 'HEAD' AND path_ord = 0 AND contains(low, ':') GROUP BY ALL
), cookie_lines AS (
    SELECT scan_id, target, 'cookie_' || lower(method) AS rule, path_ord, line_no AS ord,
           line AS found, 'ADD_COOKIE_FLAGS' AS remedy
    FROM judged_lines
), policies AS (
    SELECT scan_id, target, path_ord, cache_control AS found
    FROM judged_requests LEFT JOIN response_summary USING (capture_id) WHERE method = 'HEAD'
), entries AS (
    SELECT * FROM banner_findings JOIN banners USING (scan_id, target, rule)
    UNION ALL BY NAME
    SELECT * FROM cookie_findings JOIN cookie_lines USING (scan_id, target, rule, path_ord, ord)
    UNION ALL BY NAME
    SELECT *, if(severity = 'WARN', 'ALLOW_SCANNER', 'SET_CACHE_CONTROL') AS remedy
    FROM sensitive_cache_findings JOIN policies USING (scan_id, target, path_ord)
    UNION ALL BY NAME SELECT *, 'SET_CACHE_CONTROL' AS remedy FROM public_cache_findings
    UNION ALL BY NAME
    SELECT *, header AS missing, 'ADD_HEADER' AS remedy FROM security_header_findings
    UNION ALL BY NAME SELECT *, evidence AS found, 'ADD_SECURE' AS remedy FROM js_cookie_findings
    UNION ALL BY NAME
    SELECT *, script_url AS found, 'ADD_SECURE' AS remedy FROM sourcebuster_findings
    UNION ALL BY NAME
    SELECT *, evidence AS found, 'DISABLE_TRACKING' AS remedy FROM wpforms_findings
    UNION ALL BY NAME SELECT *, 'CHECK_BY_HAND' AS remedy FROM coverage_gaps
)
SELECT e.scan_id, e.target, rule, p.path_ord, coalesce(ord, 0) AS ord, severity,
       if(remedy = 'CHECK_BY_HAND', NULL, p.url) AS url, found, missing, remedy
FROM entries e
JOIN audit_plan p ON p.scan_id = e.scan_id AND p.target = e.target AND p.method = 'GET'
    AND p.path_ord = coalesce(e.path_ord, 0)
WHERE severity IN ('FAIL', 'WARN')
