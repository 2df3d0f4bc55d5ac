-- with: audit_records
WITH RECURSIVE nodes AS (
    SELECT table_name, new_id, parent_table, parent_id FROM audit_records
    WHERE event IN ('insert', 'default-row-insert') AND table_name IS NOT NULL AND new_id IS NOT NULL
    QUALIFY line_id = min(line_id) OVER (PARTITION BY table_name, new_id)
), traced AS (
    SELECT table_name, new_id, table_name AS root_table, new_id AS root_id, 0 AS depth
    FROM nodes WHERE parent_table IS NULL
    UNION ALL
    SELECT nodes.table_name, nodes.new_id, root_table, root_id, depth + 1
    FROM nodes JOIN traced ON traced.table_name = parent_table AND traced.new_id = parent_id
)
SELECT table_name, new_id, root_table, root_id, depth
FROM nodes LEFT JOIN traced USING (table_name, new_id)
