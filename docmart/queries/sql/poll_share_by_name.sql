-- with: remote_listings, history_names
WITH unseen AS (
    SELECT * FROM remote_listings
    WHERE name_key NOT IN (
        SELECT lower(file_name) FROM history_names
        UNION SELECT lower(file_name) FROM folder_listings WHERE place IN ('in', 'imported', 'error')
    )
    QUALIFY row_number() OVER (PARTITION BY name_key ORDER BY polled_at, path_key, listing_id) = 1
)
SELECT listing_id, full_path, file_name, polled_at,
       row_number() OVER (ORDER BY polled_at, path_key, listing_id) AS copy_order
FROM unseen
