-- The outcome of exporting each user database, without the wording of errors.
-- uses: user_databases
SELECT server, db_name, count(row_id) = count(payload) AS ok,
       if(ok, count(DISTINCT table_name), 0) AS n_tables,
       if(ok, count(row_id), 0) AS n_rows,
       if(ok, coalesce(sum(strlen(payload)), 0), 0)::BIGINT AS payload_bytes
FROM user_databases LEFT JOIN db_rows USING (server, db_name)
GROUP BY server, db_name
