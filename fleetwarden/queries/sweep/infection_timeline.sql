-- uses: sweep_evidence, php_files
WITH anchors AS (
    SELECT DISTINCT server, site_dir, path, mtime
    FROM sweep_evidence JOIN php_files USING (server, path)
    WHERE indicator IN ('dropper', 'c2_reference') OR starts_with(indicator, 'config_')
), near AS (
    SELECT f.server, site_dir, f.path, f.mtime, bool_or(a.path = f.path) AS is_anchor,
           first(a.path ORDER BY abs(epoch_us(a.mtime) - epoch_us(f.mtime)), a.path) AS anchor_path
    FROM php_files f JOIN anchors a ON a.server = f.server AND starts_with(f.path, site_dir || '/')
    WHERE abs(epoch_us(a.mtime) - epoch_us(f.mtime)) <= 3600000000
    GROUP BY ALL
)
SELECT server, site_dir, path, mtime,
       row_number() OVER (PARTITION BY server, site_dir ORDER BY mtime, path) AS event_no,
       is_anchor, anchor_path
FROM near
