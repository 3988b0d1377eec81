-- uses: audit_findings, reachability
SELECT scan_id, target,
       count(*) FILTER (f.severity = 'PASS') AS n_pass,
       count(*) FILTER (f.severity = 'FAIL') AS n_fail,
       count(*) FILTER (f.severity = 'WARN') AS n_warn,
       reachable, reachable AND n_fail = 0 AS passed
FROM audit_findings f JOIN reachability USING (scan_id, target)
GROUP BY scan_id, target, reachable
