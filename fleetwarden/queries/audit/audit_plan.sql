-- uses: requested_audits, latest_captures
WITH listed AS (
    SELECT scan_id, target,
           ['/', '/wp-login.php', '/wp-admin/', '/wp-admin/admin-ajax.php', '/shop/', '/cart/',
            '/checkout/', '/my-account/']
           || [p FOR p IN coalesce(extra_paths, []) IF p <> ''] AS paths
    FROM requested_audits
), numbered AS (
    SELECT scan_id, target, unnest(paths) AS path, generate_subscripts(paths, 1) - 1 AS path_ord
    FROM listed
), planned AS (
    SELECT *, 'GET' AS method FROM numbered
    UNION ALL SELECT *, 'HEAD' FROM numbered WHERE path_ord < 8
    UNION ALL SELECT *, 'POST' FROM numbered WHERE path_ord = 3
)
SELECT scan_id, target, method, path_ord::INT AS path_ord, path,
       CASE WHEN path_ord IN (0, 4) THEN 'public' WHEN path_ord >= 8 THEN 'extra'
            ELSE 'sensitive' END AS path_class,
       url, capture_id
FROM (SELECT *, target || path AS url FROM planned)
LEFT JOIN latest_captures USING (scan_id, target, method, url)
