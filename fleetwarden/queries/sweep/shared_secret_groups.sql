-- uses: site_configs, site_verdicts
WITH RECURSIVE sites AS (
    SELECT server, site_dir, content, compromised,
           row_number() OVER (ORDER BY server, site_dir) AS id
    FROM site_configs JOIN site_verdicts USING (server, site_dir)
), secrets AS (
    SELECT id, name,
           nullif(regexp_extract(content, 'define\( *''' || name || ''' *, *''([^''\n]*)''', 1), '')
               AS secret
    FROM (SELECT *, unnest(['DB_PASSWORD', 'AUTH_KEY']) AS name FROM sites)
), links AS (
    SELECT a.id AS reached, b.id AS next FROM secrets a JOIN secrets b USING (name, secret)
), connected AS (
    SELECT id AS origin, id AS reached FROM sites
    UNION
    SELECT origin, next FROM connected JOIN links USING (reached) WHERE next > origin
), leaders AS (
    SELECT reached AS id, min(origin) AS leader FROM connected GROUP BY reached
)
SELECT s.server, s.site_dir, l.server AS group_server, l.site_dir AS group_site,
       count(*) OVER (PARTITION BY leader) AS group_size,
       count(*) FILTER (s.compromised) OVER (PARTITION BY leader) AS n_compromised
FROM sites s JOIN leaders USING (id) JOIN sites l ON l.id = leader
