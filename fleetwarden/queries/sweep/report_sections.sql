-- The site sections of the reports, without their advice.
-- uses: site_verdicts, sweep_evidence
SELECT server,
       (row_number() OVER (PARTITION BY server ORDER BY site_dir || '/wp-config.php'))::INT
           AS site_no,
       '=== ' || regexp_replace(site_dir, '[\r\n]', ' ', 'g') || ' ===' AS heading,
       'STATUS: ' || verdict AS status_line,
       count(indicator) AS n_evidence
FROM site_verdicts LEFT JOIN sweep_evidence USING (server, site_dir)
GROUP BY server, site_dir, verdict
