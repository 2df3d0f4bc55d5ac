-- with: date_texts
WITH shown AS (
    SELECT rekv_id, map(list(column_name), list(shown)) AS dates FROM date_texts GROUP BY rekv_id
)
SELECT d.diag_id, d.snomedkode, r.cprnr, r.dset_id, r.rekv_id, r.stamansv AS rekv_stamansv,
       r.rekvnr[1:64] AS rekv_nr, 'DSETREKVMATEDIAG' AS source_table,
       NULL::VARCHAR AS choice_parent_option, NULL::VARCHAR AS choice_option,
       dates['rekvdato'] AS rekvdato, dates['modtdato'] AS modtdato, dates['forlsdato'] AS forlsdato,
       dates['svardato'] AS svardato, dates['suppldato'] AS suppldato, dates['senedato'] AS senedato
FROM diagnoses d
LEFT JOIN materials m ON m.mate_id = d.mate_id
LEFT JOIN requisitions r ON r.rekv_id = m.rekv_id
LEFT JOIN shown ON shown.rekv_id = r.rekv_id
