-- uses: judged_pages, script_references
WITH compared AS (
    SELECT target, path_ord, scan_id,
           lag(scan_id) OVER (PARTITION BY target, path_ord ORDER BY scan_id) AS prev_scan_id
    FROM judged_pages WHERE path_ord IN (5, 6) QUALIFY prev_scan_id IS NOT NULL
)
SELECT target, path_ord, c.scan_id, url, prev_scan_id,
       if(min(r.scan_id) = c.scan_id, 'ADDED', 'REMOVED') AS change
FROM compared c JOIN script_references r USING (target, path_ord)
WHERE r.scan_id IN (c.scan_id, prev_scan_id)
GROUP BY target, path_ord, c.scan_id, url, prev_scan_id
HAVING count(DISTINCT r.scan_id) = 1
