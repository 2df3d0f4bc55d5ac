-- with: remote_listings, keyed_entries
WITH compared AS (
    SELECT f.listing_id, f.full_path, f.name_key, e.entry_id,
           e.size_bytes = f.size_bytes AND e.modified_at = f.modified_at AS same,
           row_number() OVER (PARTITION BY f.name_key, e.entry_id ORDER BY f.path_key) AS turn
    FROM remote_listings f LEFT JOIN keyed_entries e ON e.path_key = f.path_key AND e.is_last
    WHERE f.is_latest
), legacy AS (
    SELECT name_key, entry_id, row_number() OVER (PARTITION BY name_key ORDER BY entry_id DESC) AS turn
    FROM keyed_entries WHERE path_key IS NULL
)
SELECT listing_id, full_path,
       CASE WHEN same THEN 'unchanged' WHEN c.entry_id IS NOT NULL THEN 'changed'
            WHEN legacy.entry_id IS NOT NULL THEN 'legacy' ELSE 'new' END AS verdict,
       coalesce(c.entry_id, legacy.entry_id) AS entry_id, verdict IN ('new', 'changed') AS must_copy
FROM compared c
LEFT JOIN legacy ON c.entry_id IS NULL AND legacy.name_key = c.name_key AND legacy.turn = c.turn
