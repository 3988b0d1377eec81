-- The planned requests of reachable audits.
-- uses: audit_plan, reachability
SELECT * FROM audit_plan
SEMI JOIN (SELECT * FROM reachability WHERE reachable) USING (scan_id, target)
