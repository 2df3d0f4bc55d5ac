-- with: logged_events
WITH entries AS (
    SELECT *, entry_id = max(entry_id) OVER (PARTITION BY lower(local_path)) AS is_last
    FROM ledger_entries
), outcomes AS (
    SELECT lower('D:\import\in\' || file_name) AS local_key, ts, line_id,
           if(event_type = 'file-success', 1, 2) AS new_status
    FROM logged_events WHERE event_type <> 'remote-copy'
)
SELECT entry_id, status AS old_status, coalesce(new_status, status) AS status,
       coalesce(ts, updated_at) AS updated_at
FROM entries LEFT JOIN outcomes ON is_last AND local_key = lower(local_path) AND ts >= updated_at
QUALIFY row_number() OVER (PARTITION BY entry_id ORDER BY ts DESC, line_id DESC) = 1
