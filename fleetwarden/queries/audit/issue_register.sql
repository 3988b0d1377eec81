-- uses: failure_history, reachability
WITH issues AS (
    SELECT target, rule, min(scan_id) AS first_scan, max(scan_id) AS last_scan, count(*) AS n_scans,
           count(*) FILTER (coalesce(n_before, 0) = 0) - 1 AS n_reopened
    FROM failure_history WHERE n_now > 0 GROUP BY target, rule
), closings AS (
    SELECT *, (SELECT min(scan_id) FROM reachability r
               WHERE reachable AND r.target = i.target AND scan_id > last_scan) AS closed_scan
    FROM issues i
)
SELECT * EXCLUDE (closed_scan), if(closed_scan IS NULL, 'OPEN', 'CLOSED') AS status, closed_scan
FROM closings
