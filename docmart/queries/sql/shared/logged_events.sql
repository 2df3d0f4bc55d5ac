-- The events of the log, once per line.
SELECT line_id,
       try_cast(left(rtrim(body ->> 'ts', 'Z'), 26) || '+00' AS TIMESTAMPTZ) AS ts,
       body ->> 'type' AS event_type,
       body ->> 'file' AS file_name,
       try_cast(body ->> 'totalRows' AS BIGINT) AS total_rows,
       try_cast(body ->> 'durationMs' AS BIGINT) AS duration_ms,
       map_entries(try_cast(body -> 'byTable' AS MAP(VARCHAR, BIGINT))) AS by_table,
       body ->> 'error' AS error_text,
       body ->> 'source' AS source_path,
       body ->> 'dest' AS dest_path
FROM (SELECT DISTINCT line_id, try_cast(line AS JSON) AS body FROM log_lines WHERE log_name = 'events')
WHERE event_type IN ('file-success', 'file-failure', 'remote-copy') AND ts IS NOT NULL
  AND regexp_full_match(body ->> 'ts', '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z')
