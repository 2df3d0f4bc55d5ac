-- The names in the old history, trimmed, once per line.
SELECT DISTINCT line_id,
       regexp_replace(line, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g') AS file_name
FROM log_lines
WHERE log_name = 'history' AND file_name <> ''
