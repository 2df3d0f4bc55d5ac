-- with: stored_rows
WITH compared AS (
    SELECT child.table_name, child.row_id,
           unnest(['inst', 'rekvnr', 'matnr']) AS column_name,
           unnest([child.inst, child.rekvnr, child.matnr::VARCHAR]) AS child_value,
           unnest([p.inst, p.rekvnr, p.matnr::VARCHAR]) AS parent_value
    FROM stored_rows child
    JOIN stored_rows p ON p.table_name = child.parent_table AND p.row_id = child.parent_id
)
SELECT * FROM compared
WHERE child_value IS DISTINCT FROM parent_value
  AND (column_name <> 'matnr' OR table_name[-4:] IN ('DIAG', 'MAKR', 'MIKR', 'KONK'))
