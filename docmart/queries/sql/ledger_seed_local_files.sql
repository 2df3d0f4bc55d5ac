SELECT file_name, full_path AS local_path, '' AS source_path, 0::BIGINT AS size_bytes, 1 AS status
FROM folder_listings
WHERE place IN ('in', 'imported', 'error') AND lower(file_name) LIKE '%.xml'
  AND lower(file_name) NOT IN (SELECT lower(file_name) FROM ledger_entries)
QUALIFY row_number() OVER (
    PARTITION BY lower(file_name) ORDER BY list_position(['in', 'imported', 'error'], place), listing_id
) = 1
