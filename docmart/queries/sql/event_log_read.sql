-- with: logged_events
SELECT * REPLACE (if(by_table IS NULL, NULL, coalesce(array_to_string(
    [entry.key || '=' || coalesce(entry.value::VARCHAR, 'null') FOR entry IN list_sort(by_table)], '; '
), '')) AS by_table)
FROM logged_events
