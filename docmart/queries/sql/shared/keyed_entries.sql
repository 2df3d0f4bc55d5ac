-- The ledger with its keys; a legacy entry has no path_key.
SELECT *, lower(file_name) AS name_key,
       if(regexp_matches(source_path, '[^\t-\r\x{85}\pZ]'), lower(source_path), NULL) AS path_key,
       entry_id = max(entry_id) OVER (PARTITION BY lower(source_path)) AS is_last
FROM ledger_entries
