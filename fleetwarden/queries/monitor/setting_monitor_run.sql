-- uses: subscribers, domain_settings, latest_setting_state
WITH compared AS (
    SELECT server, domain, raw_value, coalesce(status, 'unknown') AS prev_status, n_recipients,
           CASE translate(raw_value, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
                WHEN 'true' THEN 'enabled' WHEN 'false' THEN 'disabled' END AS reading
    FROM (SELECT server, domain, count(*) AS n_recipients FROM subscribers GROUP BY ALL)
    JOIN domain_settings USING (server, domain)
    LEFT JOIN latest_setting_state USING (server, domain)
)
SELECT server, domain, raw_value, prev_status, coalesce(reading, prev_status) AS status,
       CASE WHEN reading IS NULL THEN 'REJECTED'
            WHEN reading = 'disabled' AND prev_status <> 'disabled' THEN 'ALERT'
            WHEN reading = 'enabled' AND prev_status = 'disabled' THEN 'RESOLVED'
            ELSE 'NONE' END AS action,
       if(action IN ('ALERT', 'RESOLVED'), n_recipients, 0) AS n_messages
FROM compared
