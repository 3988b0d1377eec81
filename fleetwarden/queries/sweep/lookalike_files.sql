-- uses: discover_sites, php_files
WITH in_roots AS (
    SELECT s.server, site_dir, name, count(*) OVER (PARTITION BY name) AS n_sites,
           n_sites * 2 > (SELECT count(*) FROM discover_sites) AS is_common
    FROM discover_sites s JOIN php_files f ON f.server = s.server AND folder = site_dir
), names AS (
    SELECT DISTINCT name, is_common,
           [left(name, i) || substr(name, i + 2) FOR i IN range(length(name))] AS shortened
    FROM in_roots
), imitations AS (
    SELECT odd.name, min(usual.name) AS imitates
    FROM names odd JOIN names usual ON usual.is_common AND NOT odd.is_common
    WHERE list_contains(odd.shortened, usual.name) OR list_contains(usual.shortened, odd.name)
       OR list_contains([p[1] = p[2] FOR p IN list_zip(odd.shortened, usual.shortened)], true)
    GROUP BY odd.name
)
SELECT server, site_dir, name, imitates, n_sites FROM in_roots JOIN imitations USING (name)
