-- with: audit_records
SELECT file_name,
       count(*) FILTER (event IN ('insert', 'default-row-insert')) AS counted_rows,
       count(*) FILTER (event = 'skip') AS skipped_rows,
       count(*) FILTER (event = 'file-summary') AS summaries,
       coalesce(sum(params_number) FILTER (event = 'file-summary'), 0)::BIGINT AS reported_rows,
       CASE WHEN summaries = 0 THEN 'no_summary'
            WHEN reported_rows = counted_rows THEN 'balanced' ELSE 'mismatch' END AS verdict
FROM audit_records WHERE file_name IS NOT NULL GROUP BY file_name
