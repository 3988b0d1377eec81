-- uses: backdoor_modules, php_files
SELECT DISTINCT server, site_dir, slug, path, pattern AS signature
FROM backdoor_modules JOIN php_files USING (server)
JOIN threat_list t ON t.kind = 'signature'
    AND regexp_matches(content, replace(regexp_escape(pattern), '\.', '[^\n]'))
WHERE has_module
  AND starts_with(path, site_dir || '/wp-content/plugins/' || slug || '/wpos-analytics/')
