-- For every rule that a target ever failed, its number of failures in each reachable audit.
-- uses: audit_findings, reachability
WITH failures AS (
    SELECT scan_id, target, rule, count(*) AS n
    FROM audit_findings WHERE severity = 'FAIL' GROUP BY ALL
)
SELECT target, scan_id, rule,
       lag(scan_id) OVER in_order AS prev_scan_id,
       lag(coalesce(n, 0)) OVER in_order AS n_before,
       coalesce(n, 0) AS n_now
FROM (SELECT scan_id, target FROM reachability WHERE reachable)
JOIN (SELECT DISTINCT target, rule FROM failures) USING (target)
LEFT JOIN failures USING (scan_id, target, rule)
WINDOW in_order AS (PARTITION BY target, rule ORDER BY scan_id)
