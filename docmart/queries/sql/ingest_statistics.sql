-- with: logged_events
WITH per_table AS (
    SELECT upper(entry.key) AS name, sum(coalesce(entry.value, 0)) AS total
    FROM (SELECT unnest(by_table) AS entry FROM logged_events WHERE event_type = 'file-success')
    GROUP BY ALL
)
SELECT count(*) FILTER (event_type <> 'remote-copy') AS total_files,
       count(*) FILTER (event_type = 'file-success') AS success_files,
       count(*) FILTER (event_type = 'file-failure') AS failed_files,
       coalesce(sum(total_rows) FILTER (event_type = 'file-success'), 0)::BIGINT AS total_rows,
       (SELECT coalesce(string_agg(name || '=' || total, '; ' ORDER BY name), '') FROM per_table)
           AS per_table,
       max(ts) FILTER (event_type = 'file-success') AS last_success_at,
       max(ts) FILTER (event_type = 'file-failure') AS last_failure_at,
       count(*) FILTER (event_type = 'remote-copy') AS remote_files_copied,
       max(ts) FILTER (event_type = 'remote-copy') AS last_remote_copy_at
FROM logged_events
