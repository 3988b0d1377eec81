-- uses: site_configs
WITH tested AS (
    SELECT server, site_dir,
           size_bytes > 8000 AS config_size,
           EXISTS (SELECT 1 FROM threat_list t
                   WHERE t.kind = 'c2_domain' AND contains(content, pattern)) AS config_c2,
           contains(content, 'wpos_analytics_anl') OR contains(content, 'wpos-analytics')
               AS config_marker,
           regexp_matches(
               translate(content, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
               'eth_call|ethereum|smart[^\n]?contract') AS config_chain
    FROM site_configs WHERE kind = 'file'
)
SELECT server, site_dir, indicator
FROM tested UNPIVOT (holds FOR indicator IN (config_size, config_c2, config_marker, config_chain))
WHERE holds
