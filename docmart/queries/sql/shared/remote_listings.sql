-- The XML files seen on the share, and whether a listing is the latest of its path.
SELECT *, lower(full_path) AS path_key, lower(file_name) AS name_key,
       row_number() OVER (PARTITION BY lower(full_path) ORDER BY polled_at DESC, listing_id DESC) = 1
           AS is_latest
FROM folder_listings
WHERE place = 'remote' AND lower(file_name) LIKE '%.xml'
