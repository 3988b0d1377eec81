-- uses: judged_pages, quoted_scripts
SELECT scan_id, target, path_ord, ord, src, url
FROM judged_pages JOIN quoted_scripts USING (capture_id)
