-- uses: export_outcomes
SELECT server, db_name, table_name, count(*) AS n_rows, count(DISTINCT address) AS n_addresses
FROM (SELECT *, CASE WHEN json_valid(payload) THEN payload ->> 'mail' END AS address FROM db_rows)
SEMI JOIN (FROM export_outcomes WHERE ok) USING (server, db_name)
WHERE contains(address, '@')
GROUP BY ALL
