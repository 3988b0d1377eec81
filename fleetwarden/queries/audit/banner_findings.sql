-- uses: judged_lines
WITH homes AS (
    SELECT scan_id, target,
           if(bool_or(starts_with(low, 'x-powered-by:')), 'FAIL', 'PASS') AS x_powered_by,
           if(bool_or(starts_with(low, 'x-aspnet-version:')
                      OR starts_with(low, 'x-aspnetmvc-version:')), 'FAIL', 'PASS')
               AS aspnet_version,
           if(bool_or(starts_with(low, 'x-generator:')), 'WARN', 'PASS') AS x_generator,
           CASE WHEN bool_or(starts_with(low, 'server:') AND regexp_matches(
                    low, '[0-9]\.[0-9]|ubuntu|debian|centos|fedora|win|microsoft|php')) THEN 'FAIL'
                WHEN bool_or(starts_with(low, 'server:')) THEN 'WARN' ELSE 'PASS' END AS server
    FROM judged_lines WHERE method = 'HEAD' AND path_ord = 0
    GROUP BY scan_id, target
)
SELECT * FROM homes
UNPIVOT (severity FOR rule IN (x_powered_by, aspnet_version, x_generator, server))
