-- uses: site_verdicts, compliance_summary, requested_audits, latest_setting_state
-- uses: dump_coverage, expired_backups, orphan_dumps
WITH last_audits AS (
    SELECT * FROM compliance_summary JOIN requested_audits USING (scan_id, target)
    QUALIFY scan_id = max(scan_id) OVER (PARTITION BY target)
), deletable AS (
    SELECT server, size_bytes FROM expired_backups
    UNION ALL SELECT server, size_bytes FROM orphan_dumps
)
SELECT server,
    (SELECT count(*) FROM site_verdicts x WHERE x.server = s.server AND compromised)
        AS n_compromised,
    (SELECT count(*) FROM last_audits x WHERE x.server = s.server AND NOT passed)
        AS n_failing_targets,
    (SELECT count(*) FROM latest_setting_state x WHERE x.server = s.server AND status = 'disabled')
        AS n_disabled,
    (SELECT count(*) FROM dump_coverage x WHERE x.server = s.server AND state <> 'FRESH')
        AS n_unprotected_dbs,
    (SELECT coalesce(sum(size_bytes), 0)::BIGINT FROM deletable x WHERE x.server = s.server)
        AS reclaimable_bytes
FROM fleet_servers s
