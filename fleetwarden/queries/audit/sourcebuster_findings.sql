-- uses: judged_pages, quoted_scripts, latest_captures
WITH first_pages AS (
    SELECT * FROM judged_pages WHERE regexp_matches(low_body, 'sourcebuster|sbjs')
    QUALIFY row_number() OVER (PARTITION BY scan_id, target ORDER BY path_ord) = 1
), first_scripts AS (
    SELECT capture_id, arg_min(url, ord) AS script_url
    FROM quoted_scripts WHERE regexp_matches(low_src, 'sourcebuster|sbjs') GROUP BY capture_id
), scripts AS (
    -- With one tilde per byte of every other character, a count of characters is one of bytes.
    SELECT scan_id, target, url AS script_url,
           lower(left(regexp_replace(regexp_replace(regexp_replace(body,
               '[\x{80}-\x{7FF}]', '~~', 'g'), '[\x{800}-\x{FFFF}]', '~~~', 'g'),
               '[\x{10000}-\x{10FFFF}]', '~~~~', 'g'), 100000)) AS script
    FROM latest_captures WHERE method = 'GET' AND url IN (SELECT script_url FROM first_scripts)
)
SELECT scan_id, target, 'sourcebuster' AS rule, path_ord, script_url,
       if(regexp_matches(regexp_replace(concat(low_body, script), '[\t\r\f\x0B]', ' ', 'g'),
                         'sbjs\.init *\( *\{[^}\n]*secure *: *true|["'']secure["''] *: *true'),
          'PASS', 'FAIL') AS severity
FROM first_pages
LEFT JOIN first_scripts USING (capture_id)
LEFT JOIN scripts USING (scan_id, target, script_url)
