-- with: audit_records
SELECT event, coalesce(table_name, '') AS table_name, count(*) AS records,
       count(duration_ms) AS timed_records, sum(duration_ms)::BIGINT AS total_ms,
       avg(duration_ms) AS mean_ms, max(duration_ms) AS max_ms
FROM audit_records WHERE event IN ('insert', 'skip', 'file-summary') GROUP BY ALL
