-- with: remote_listings, keyed_entries
WITH copied AS (
    SELECT f.*
    FROM remote_listings f LEFT JOIN keyed_entries e ON e.path_key = f.path_key AND e.is_last
    WHERE f.is_latest AND if(
        e.entry_id IS NULL,
        f.name_key NOT IN (SELECT name_key FROM keyed_entries WHERE path_key IS NULL),
        e.size_bytes <> f.size_bytes OR e.modified_at IS DISTINCT FROM f.modified_at
    )
)
SELECT entry_id, source_path, file_name, size_bytes, modified_at, local_path, status, updated_at
FROM keyed_entries ANTI JOIN copied USING (path_key)
UNION ALL
SELECT NULL, full_path, file_name, size_bytes, modified_at, 'D:\import\in\' || file_name, 0, polled_at
FROM copied
