-- uses: judged_pages
WITH found AS (
    SELECT scan_id, target, path_ord, regexp_extract_all(
        body, '(?i:document\.coo)[kK](?i:ie)[ \t\r\f\x0B]*=[^;<\n]{5,150}')[:20] AS writes
    FROM judged_pages
), numbered AS (
    SELECT *, unnest(writes) AS text, generate_subscripts(writes, 1) - 1 AS ord FROM found
)
SELECT scan_id, target, path_ord, ord::INT AS ord, 'js_cookie' AS rule, left(text, 120) AS evidence,
       if(regexp_matches(text, '[sS](?i:ecure)'), 'PASS', 'FAIL') AS severity
FROM numbered
