-- with: stored_rows, rooted_rows, mart_tables
SELECT t.table_name,
       count(rooted.row_id) AS kept,
       count(child.row_id) FILTER (p.row_id IS NULL AND rooted.row_id IS NULL) AS no_parent,
       count(p.row_id) FILTER (rooted.row_id IS NULL) AS parent_rejected
FROM mart_tables t
LEFT JOIN stored_rows child ON child.table_name = t.table_name
LEFT JOIN stored_rows p ON p.table_name = child.parent_table AND p.row_id = child.parent_id
LEFT JOIN rooted_rows rooted ON rooted.table_name = child.table_name AND rooted.row_id = child.row_id
WHERE level > 0
GROUP BY t.table_name
