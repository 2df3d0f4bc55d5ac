-- with: keyed_entries
SELECT path_key, entry_id, size_bytes, modified_at, local_path, status, updated_at,
       count(*) OVER (PARTITION BY path_key) AS entries
FROM keyed_entries WHERE path_key IS NOT NULL
QUALIFY is_last
