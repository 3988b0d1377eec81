-- uses: config_indicators, site_configs
WITH flagged AS (
    SELECT server, site_dir, string_agg(indicator, ' ' ORDER BY indicator) AS indicators
    FROM config_indicators GROUP BY server, site_dir
), numbered AS (
    SELECT server, site_dir, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, string_split(content, chr(10)) AS lines FROM site_configs)
), injected AS (
    SELECT server, site_dir, min(line_no)::INT AS line_no FROM numbered
    WHERE contains(line, 'wp-settings.php') AND (contains(line, 'wpos_analytics_anl')
        OR EXISTS (SELECT 1 FROM threat_list WHERE kind = 'c2_domain' AND contains(line, pattern)))
    GROUP BY server, site_dir
)
SELECT *, CASE WHEN line_no IS NOT NULL THEN 'CONFIRMED'
               WHEN indicators = 'config_size' THEN 'SIZE_ONLY' ELSE 'REVIEW' END AS triage
FROM flagged LEFT JOIN injected USING (server, site_dir)
