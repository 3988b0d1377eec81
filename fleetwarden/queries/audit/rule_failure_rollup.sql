-- uses: audit_findings, requested_audits
SELECT CASE grouping(rule, server) WHEN 0 THEN 'server' WHEN 1 THEN 'rule' ELSE 'scan' END AS level,
       scan_id, rule, server,
       count(DISTINCT target) AS n_audits,
       count(DISTINCT target) FILTER (severity = 'FAIL') AS n_failing,
       count(*) FILTER (severity = 'FAIL') AS n_fail,
       n_failing / n_audits AS fail_share
FROM audit_findings JOIN requested_audits USING (scan_id, target)
WHERE severity <> 'ERROR'
GROUP BY scan_id, ROLLUP (rule, server)
