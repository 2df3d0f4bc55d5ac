-- The rows of the eight tables below the anchor, with their links and their values as JSON.
SELECT 'DSETREKV' AS table_name, rekv_id AS row_id, 'DSET' AS parent_table, dset_id AS parent_id,
       inst, rekvnr, NULL::BIGINT AS matnr,
       json_array(*COLUMNS(* EXCLUDE (rekv_id, dset_id)))::VARCHAR AS stored_values
FROM requisitions
UNION ALL
SELECT 'DSETREKVMATE', mate_id, 'DSETREKV', rekv_id, inst, rekvnr, matnr,
       json_array(inst, rekvnr, matnr, mattype)::VARCHAR
FROM materials
UNION ALL
SELECT 'DSETREKVMATEDIAG', diag_id, 'DSETREKVMATE', mate_id, inst, rekvnr, matnr,
       json_array(inst, rekvnr, matnr, sekvensnr, snomedkode, fritekst)::VARCHAR
FROM diagnoses
UNION ALL
SELECT 'DSETREKVMATE' || text_kind, text_id, 'DSETREKVMATE', mate_id, inst, rekvnr, matnr,
       json_array(inst, rekvnr, matnr, sekvensnr, fritekst)::VARCHAR
FROM report_texts
WHERE text_kind IN ('MAKR', 'MIKR', 'KONK')
UNION ALL
SELECT if(mate_id IS NULL, 'DSETREKVLPRP', 'DSETREKVMATELPRP'), lprp_id,
       if(mate_id IS NULL, 'DSETREKV', 'DSETREKVMATE'), coalesce(mate_id, rekv_id), inst, rekvnr, NULL,
       json_array(*COLUMNS(* EXCLUDE (lprp_id, rekv_id, mate_id)))::VARCHAR
FROM lab_counts
