-- uses: export_outcomes
SELECT server, db_name, table_name, count(*) AS n_rows,
       sum(('0x' || left(sha256(payload), 8))::BIGINT)::BIGINT AS checksum, 0::BIGINT AS n_different
FROM db_rows SEMI JOIN (SELECT * FROM export_outcomes WHERE ok) USING (server, db_name)
GROUP BY server, db_name, table_name
