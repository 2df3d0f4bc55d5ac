SELECT table_name, inst, rekvnr, matnr, sekvensnr,
       count(*) AS row_count, min(id) AS first_id, max(id) AS last_id
FROM (
    SELECT 'DSETREKVMATEDIAG' AS table_name, diag_id AS id, inst, rekvnr, matnr, sekvensnr FROM diagnoses
    UNION ALL SELECT 'DSETREKVMATE', mate_id, inst, rekvnr, matnr, NULL FROM materials
    UNION ALL SELECT 'DSETREKV', rekv_id, inst, rekvnr, NULL, NULL FROM requisitions
)
GROUP BY ALL
HAVING count(*) > 1
