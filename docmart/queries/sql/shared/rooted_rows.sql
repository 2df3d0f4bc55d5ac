-- The stored rows whose chain of parents reaches a requisition, with that requisition's id.
SELECT table_name, row_id, row_id AS rekv_id FROM stored_rows WHERE table_name = 'DSETREKV'
UNION ALL
SELECT child.table_name, child.row_id, parent.rekv_id
FROM stored_rows child
JOIN rooted_rows parent ON parent.table_name = child.parent_table AND parent.row_id = child.parent_id
