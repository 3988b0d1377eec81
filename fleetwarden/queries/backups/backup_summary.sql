-- uses: export_outcomes, orphan_dumps
SELECT server, count(db_name) AS n_databases,
       count(*) FILTER (ok) AS n_ok, count(*) FILTER (NOT ok) AS n_failed,
       coalesce(sum(o.n_rows), 0)::BIGINT AS n_rows,
       (SELECT count(*) FROM orphan_dumps d WHERE d.server = s.server) AS n_orphans,
       CASE WHEN if(platform = 'windows',
                    server NOT IN (SELECT server FROM db_catalog WHERE db_name <> ''),
                    n_databases = 0) THEN 'NO_LISTING'
            WHEN n_failed > 0 THEN 'FAILED' ELSE 'OK' END AS status
FROM fleet_servers s LEFT JOIN export_outcomes o USING (server)
GROUP BY s.server, platform
