SELECT DISTINCT seq, server, domain, ts,
       CASE translate(raw_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            WHEN 'true' THEN 'enabled' WHEN 'false' THEN 'disabled' END AS status,
       CASE WHEN coalesce(raw_value, '') = '' THEN 'missing'
            WHEN status IS NULL THEN 'unexpected' END AS reject_reason
FROM setting_polls
