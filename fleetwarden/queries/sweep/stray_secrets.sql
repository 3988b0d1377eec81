-- uses: site_configs, php_files
WITH secrets AS (
    SELECT secret_name,
           regexp_extract(content, 'define\( *''' || secret_name || ''' *, *''([^''\n]*)''', 1)
               AS secret
    FROM (SELECT content, unnest(['DB_PASSWORD', 'AUTH_KEY']) AS secret_name FROM site_configs)
)
SELECT server, path, secret_name, count(DISTINCT secret) AS n_secrets, count(*) AS n_sites
FROM (FROM php_files ANTI JOIN site_configs USING (server, path))
JOIN secrets ON contains(content, secret)
WHERE length(secret) >= 8
GROUP BY ALL
