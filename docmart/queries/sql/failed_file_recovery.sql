-- with: logged_events
WITH outcomes AS (
    SELECT lower(file_name) AS file_key, ts, event_type = 'file-failure' AS failed,
           bool_or(event_type = 'file-failure') OVER (
               PARTITION BY lower(file_name) ORDER BY ts DESC, line_id DESC) AS fails_again
    FROM logged_events WHERE event_type <> 'remote-copy' AND file_name IS NOT NULL
)
SELECT file_key, count(*) FILTER (failed) AS failures, count(*) FILTER (NOT failed) AS successes,
       min(ts) FILTER (failed) AS first_failure_at, max(ts) FILTER (failed) AS last_failure_at,
       min(ts) FILTER (NOT fails_again) AS recovered_at
FROM outcomes GROUP BY file_key HAVING failures > 0
