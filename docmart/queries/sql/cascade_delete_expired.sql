-- with: stored_rows, rooted_rows, mart_tables, date_texts
WITH doomed AS (
    SELECT table_name, row_id, rekv_id FROM rooted_rows JOIN date_texts USING (rekv_id)
    WHERE column_name = 'modtdato' AND day < DATE '2023-01-01'
)
SELECT table_name, count(row_id) AS rows_before, count(rekv_id) AS rows_deleted,
       count(row_id) - count(rekv_id) AS rows_left
FROM mart_tables LEFT JOIN stored_rows USING (table_name) LEFT JOIN doomed USING (table_name, row_id)
WHERE level > 0
GROUP BY table_name
