-- with: remote_listings
WITH judged AS (
    SELECT *, path_key > min(path_key) OVER (PARTITION BY name_key)
        OR name_key IN (SELECT lower(file_name) FROM folder_listings WHERE place = 'in') AS collides
    FROM remote_listings WHERE is_latest
)
SELECT listing_id, file_name, collides,
       file_name[:-5] || if(collides, strftime(make_timestamp(epoch_us(polled_at)), '_%Y%m%d_%H%M%S'), '')
           || file_name[-4:] AS landing_name
FROM judged
