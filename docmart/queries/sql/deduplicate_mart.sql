-- with: stored_rows
WITH top AS (
    SELECT table_name, row_id, min(row_id) OVER (PARTITION BY stored_values) AS kept_id
    FROM stored_rows WHERE parent_table = 'DSET'
), middle AS (
    SELECT s.table_name, s.row_id, min(s.row_id) OVER (
        PARTITION BY s.table_name, stored_values, coalesce(top.kept_id, parent_id)) AS kept_id
    FROM stored_rows s LEFT JOIN top ON top.row_id = parent_id
    WHERE parent_table = 'DSETREKV'
), bottom AS (
    SELECT s.table_name, s.row_id, min(s.row_id) OVER (
        PARTITION BY s.table_name, stored_values, coalesce(middle.kept_id, parent_id)) AS kept_id
    FROM stored_rows s LEFT JOIN middle ON middle.row_id = parent_id AND middle.table_name = parent_table
    WHERE parent_table = 'DSETREKVMATE'
)
SELECT * FROM (FROM top UNION ALL FROM middle UNION ALL FROM bottom) WHERE row_id <> kept_id
