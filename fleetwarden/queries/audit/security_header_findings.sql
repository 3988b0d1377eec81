-- uses: judged_lines
WITH asked AS (
    SELECT *, unnest(range(6))::INT AS ord,
           unnest(['x-frame-options', 'x-content-type-options', 'strict-transport-security',
                   'content-security-policy', 'referrer-policy', 'permissions-policy']) AS header
    FROM judged_lines WHERE method = 'HEAD' AND path_ord = 0
)
SELECT scan_id, target, ord, 'security_header' AS rule, header,
       arg_min(rest, line_no) FILTER (starts_with(low, header || ':')) AS value,
       if(value IS NULL, 'WARN', 'PASS') AS severity
FROM asked GROUP BY scan_id, target, ord, header
