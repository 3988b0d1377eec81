-- uses: audit_plan, latest_captures
SELECT p.scan_id, p.target, 'reachable' AS rule, coalesce(ok, false) AS reachable,
       if(reachable, 'PASS', 'ERROR') AS severity
FROM audit_plan p LEFT JOIN latest_captures USING (capture_id)
WHERE p.method = 'GET' AND path_ord = 0
