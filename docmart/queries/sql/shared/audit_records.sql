-- The lines of the audit that have eleven cells and start with a time, once per line.
SELECT line_id,
       try_cast(cells[1] || '+00' AS TIMESTAMPTZ) AS logged_at,
       cells[2] AS file_name, cells[3] AS event, cells[4] AS element_name, cells[5] AS table_name,
       numbers[6] AS new_id, cells[7] AS parent_table, numbers[8] AS parent_id,
       CASE WHEN cells[3] IN ('insert', 'skip') THEN numbers[10]
            WHEN cells[3] = 'file-summary' THEN numbers[9] END AS duration_ms,
       cells[11] AS params, numbers[11] AS params_number
FROM (
    SELECT line_id,
           [nullif(if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell), '')
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells,
           [if(regexp_full_match(cell, '[0-9]{1,18}'), try_cast(cell AS BIGINT), NULL)
            FOR cell IN cells] AS numbers
    FROM (SELECT DISTINCT line_id, line FROM audit_lines)
    WHERE regexp_full_match(line || ',', '(("([^"]|"")*"|[^",\r\n][^,\r\n]*|),){11}')
)
WHERE regexp_full_match(cells[1], '\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d') AND logged_at IS NOT NULL
