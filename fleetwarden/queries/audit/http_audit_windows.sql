-- uses: reachability, judged_lines, security_header_findings
WITH heads AS (
    SELECT scan_id, target, path_ord, path_class,
           bool_or(contains(low, 'x-powered-by:')) AS has_powered_by,
           bool_or(contains(low, 'x-generator:')) AS has_generator,
           bool_or(starts_with(low, 'server:')) AS has_server,
           list(line_no) FILTER (starts_with(low, 'server:') AND regexp_matches(
               low, '[0-9]\.[0-9]|ubuntu|debian|centos|win|microsoft')) AS detailed,
           bool_or(contains(line, '404') AND contains(line, 'HTTP')) AS not_found,
           arg_min(low, line_no) FILTER (contains(low, 'cache-control:')) AS policy
    FROM judged_lines WHERE method = 'HEAD' GROUP BY ALL
), homes AS (
    SELECT * FROM heads WHERE path_ord = 0
), cookies AS (
    SELECT * FROM judged_lines
    WHERE method = 'GET' AND path_ord IN (1, 5, 6, 7) AND starts_with(low, 'set-cookie:')
)
SELECT scan_id, target, rule, 0 AS path_ord, 0 AS ord, 0 AS check_no,
       if(reachable, 'INFO', 'ERROR') AS severity
FROM reachability
UNION ALL
SELECT scan_id, target, 'x_powered_by', 0, 0, 1, if(has_powered_by, 'FAIL', 'PASS') FROM homes
UNION ALL
SELECT scan_id, target, 'x_generator', 0, 0, 1, if(has_generator, 'WARN', 'PASS') FROM homes
UNION ALL
SELECT scan_id, target, 'server', 0, unnest(detailed), 1, 'FAIL' FROM homes
UNION ALL
SELECT scan_id, target, 'server', 0, 0, 1, if(has_server, 'WARN', 'PASS')
FROM homes WHERE detailed IS NULL
UNION ALL
SELECT scan_id, target, 'cookie_get', path_ord, line_no, 2,
       if(contains(low, 'httponly') AND contains(low, 'secure') AND contains(low, 'samesite'),
          'PASS', 'FAIL')
FROM cookies
UNION ALL
SELECT scan_id, target, 'no_cookies', 0, 0, 2, 'WARN'
FROM homes ANTI JOIN cookies USING (scan_id, target)
UNION ALL
SELECT scan_id, target, 'cache_sensitive', path_ord, 0, 3,
       CASE WHEN not_found THEN 'INFO'
            WHEN contains(policy, 'no-store') AND contains(policy, 'no-cache')
                 AND contains(policy, 'private') THEN 'PASS' ELSE 'FAIL' END
FROM heads WHERE path_class = 'sensitive' AND path_ord <> 3
UNION ALL
SELECT scan_id, target, 'cache_public', path_ord, 0, 3, if(policy IS NULL, 'WARN', 'PASS')
FROM heads WHERE path_class = 'public'
UNION ALL
SELECT scan_id, target, rule, 0, ord, 4, severity FROM security_header_findings
