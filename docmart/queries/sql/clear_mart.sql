-- with: stored_rows, mart_tables
SELECT table_name, level, (row_number() OVER (ORDER BY level DESC, table_name))::INTEGER AS step,
       if(level = 0, (SELECT count(DISTINCT dset_id) FROM requisitions), count(row_id)) AS rows_deleted,
       0::BIGINT AS rows_left
FROM mart_tables LEFT JOIN stored_rows USING (table_name)
GROUP BY table_name, level
