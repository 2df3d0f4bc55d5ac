-- with: remote_listings
WITH deliveries AS (
    SELECT DISTINCT lower(regexp_extract(full_path, '(?s)^(.*)\\', 1)) AS folder,
           make_timestamp(epoch_us(modified_at))::DATE AS day
    FROM remote_listings
)
SELECT folder, day + 1 AS gap_start, lead(day) OVER later - 1 AS gap_end,
       (lead(day) OVER later - day - 1)::INTEGER AS missing_days
FROM deliveries
WINDOW later AS (PARTITION BY folder ORDER BY day)
QUALIFY missing_days > 0
