-- with: stored_rows, mart_tables, date_texts
WITH sizes AS (
    SELECT table_name, if(table_name = 'DSET', (SELECT count(DISTINCT dset_id) FROM requisitions),
                          count(row_id)) AS row_count
    FROM mart_tables LEFT JOIN stored_rows USING (table_name) GROUP BY table_name
)
SELECT 'vw_' || table_name AS view_name, row_count FROM sizes
UNION ALL
SELECT 'vw_' || table_name || '_WithCounts', row_count
FROM sizes WHERE table_name IN ('DSET', 'DSETREKV', 'DSETREKVMATE')
UNION ALL
SELECT 'vw_DSETREKV_DateNormalizationIssues', count(DISTINCT rekv_id)
FROM date_texts WHERE text IS NOT NULL AND day IS NULL
UNION ALL
SELECT 'vw_Snomed', count(*) FROM diagnoses
