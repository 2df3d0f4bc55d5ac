-- with: logged_events
WITH additions AS (
    SELECT ts, event_type AS counter_name, 1 AS amount FROM logged_events
    UNION ALL
    SELECT ts, 'rows', total_rows FROM logged_events WHERE event_type = 'file-success'
    UNION ALL
    SELECT ts, 'rows:' || upper(entry.key), entry.value
    FROM (SELECT ts, unnest(by_table) AS entry FROM logged_events WHERE event_type = 'file-success')
)
SELECT make_timestamp(epoch_us(ts))::DATE AS event_day, counter_name,
       sum(coalesce(amount, 0))::BIGINT AS total
FROM additions GROUP BY ALL
