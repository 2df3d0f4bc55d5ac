-- with: logged_events
WITH copies AS (
    SELECT line_id, lower(string_split(dest_path, '\')[-1]) AS local_name, ts AS copied_at
    FROM logged_events WHERE event_type = 'remote-copy'
)
SELECT copies.*, coalesce(event_type, 'waiting') AS outcome,
       epoch_us(ts) - epoch_us(copied_at) AS latency_us
FROM copies LEFT JOIN logged_events o
    ON event_type <> 'remote-copy' AND lower(file_name) = local_name AND ts >= copied_at
QUALIFY row_number() OVER (PARTITION BY copies.line_id ORDER BY ts, o.line_id) = 1
