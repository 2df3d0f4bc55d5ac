-- with: date_texts
SELECT 'DSET' AS check_name, count(DISTINCT dset_id) AS row_count FROM requisitions
UNION ALL
SELECT 'DSETREKV', count(*) FROM requisitions
UNION ALL
SELECT 'DateNormalizationIssues', count(DISTINCT rekv_id)
FROM date_texts WHERE text IS NOT NULL AND day IS NULL
