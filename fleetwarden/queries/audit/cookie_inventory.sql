-- uses: cookie_findings
SELECT scan_id, cookie,
       count(DISTINCT target) AS n_targets,
       count(DISTINCT target) FILTER (severity = 'FAIL') AS n_failing_targets,
       count(*) AS n_lines,
       count(*) FILTER (contains(missing, 'HttpOnly')) AS n_no_httponly,
       count(*) FILTER (contains(missing, 'Secure')) AS n_no_secure,
       count(*) FILTER (contains(missing, 'SameSite')) AS n_no_samesite
FROM cookie_findings GROUP BY scan_id, cookie
