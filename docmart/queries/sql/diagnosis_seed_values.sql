SELECT diag_id, '(' || mate_id || ', ' || array_to_string([
    coalesce('N' || chr(39) || replace(value, chr(39), repeat(chr(39), 2)) || chr(39), 'NULL')
    FOR value IN [inst, rekvnr, matnr::VARCHAR, sekvensnr, snomedkode, fritekst]
], ', ') || ')' AS values_text
FROM diagnoses
