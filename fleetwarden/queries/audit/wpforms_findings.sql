-- uses: judged_pages, header_lines, quoted_scripts
WITH cookies AS (
    SELECT capture_id, bool_or(regexp_matches(low, '; *secure')) AS is_secure
    FROM header_lines WHERE starts_with(low, 'set-cookie:') AND contains(low, '_wpfuuid')
    GROUP BY capture_id
), shown AS (
    SELECT scan_id, target, 'wpforms' AS rule, path_ord,
           CASE WHEN is_secure IS NOT NULL THEN 'cookie'
                WHEN capture_id IN (SELECT capture_id FROM quoted_scripts
                                    WHERE contains(low_src, 'wpforms-tracking')) THEN 'script'
                WHEN len([l FOR l IN string_split(low_body, chr(10)) IF contains(l, '_wpfuuid')
                          AND NOT regexp_matches(l, 'src=|/\*|<!--')]) > 0 THEN 'inline'
           END AS evidence,
           if(NOT is_secure, 'FAIL', 'WARN') AS severity
    FROM judged_pages LEFT JOIN cookies USING (capture_id)
)
SELECT * FROM shown WHERE evidence IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY scan_id, target ORDER BY path_ord) = 1
