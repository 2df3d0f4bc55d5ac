-- with: remote_listings
SELECT path_key,
       (row_number() OVER (PARTITION BY path_key
                           ORDER BY min(polled_at), modified_at, size_bytes))::INTEGER AS version_no,
       size_bytes, modified_at, min(polled_at) AS first_seen_at, max(polled_at) AS last_seen_at,
       count(*) AS sightings
FROM remote_listings GROUP BY path_key, size_bytes, modified_at
