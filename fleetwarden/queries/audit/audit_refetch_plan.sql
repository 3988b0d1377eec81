-- uses: audit_plan, latest_captures, reachability, audit_findings
WITH attempts AS (
    SELECT scan_id, target, method, url, count(DISTINCT capture_id) AS n,
           max(capture_id) FILTER (ok) AS last_ok_capture_id
    FROM http_captures GROUP BY ALL
), judged AS (
    SELECT scan_id, target, 'HEAD' AS method, if(check_no = 3, path_ord, 0) AS path_ord,
           count(*) FILTER (severity = 'PASS') AS passes,
           count(*) FILTER (severity = 'FAIL') AS fails,
           count(*) FILTER (severity = 'WARN') AS warnings
    FROM audit_findings WHERE check_no IN (1, 3, 4) GROUP BY ALL
)
SELECT scan_id, target, method, path_ord, url,
       if(capture_id IS NULL, 'NOT_FETCHED', 'FAILED') AS reason, reachable,
       coalesce(n, 0) AS n_attempts, last_ok_capture_id, coalesce(passes, 0) AS n_pass,
       coalesce(fails, 0) AS n_fail, coalesce(warnings, 0) AS n_warn
FROM (FROM audit_plan ANTI JOIN (FROM latest_captures WHERE ok) USING (capture_id))
JOIN reachability USING (scan_id, target)
LEFT JOIN attempts USING (scan_id, target, method, url)
LEFT JOIN judged USING (scan_id, target, method, path_ord)
