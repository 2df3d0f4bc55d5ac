-- with: stored_rows
SELECT table_name, row_id, parent_table, parent_id
FROM stored_rows child
WHERE parent_table <> 'DSET' AND NOT EXISTS (
    SELECT 1 FROM stored_rows p WHERE p.table_name = child.parent_table AND p.row_id = child.parent_id
)
