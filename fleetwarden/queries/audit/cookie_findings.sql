-- uses: judged_lines
SELECT scan_id, target, 'cookie_' || lower(method) AS rule, path_ord, line_no AS ord,
       split_part(rest, '=', 1) AS cookie,
       concat_ws(' ', if(contains(low, 'httponly'), NULL, 'HttpOnly'),
                      if(regexp_matches(low, '; *secure'), NULL, 'Secure'),
                      if(contains(low, 'samesite'), NULL, 'SameSite')) AS missing,
       if(missing = '', 'PASS', 'FAIL') AS severity
FROM judged_lines WHERE method <> 'HEAD' AND starts_with(low, 'set-cookie:')
