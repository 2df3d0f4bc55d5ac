WITH cells AS (
    SELECT diag_id, [
        diag_id::VARCHAR,
        if(length(cprnr) > 2, repeat('*', length(cprnr) - 2) || cprnr[-2:], repeat('*', length(cprnr))),
        snomedkode,
        fritekst
    ] AS cells
    FROM diagnoses LEFT JOIN materials USING (mate_id) LEFT JOIN requisitions USING (rekv_id)
)
SELECT diag_id, array_to_string([
    if(regexp_matches(cell, '[",\r\n]'), '"' || replace(cell, '"', '""') || '"', coalesce(cell, ''))
    FOR cell IN cells
], ',') AS csv_line
FROM cells
