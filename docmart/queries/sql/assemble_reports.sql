-- with: codes
WITH texts AS (
    SELECT mate_id, text_kind, string_agg(fritekst, '' ORDER BY
        try_cast(regexp_extract(sekvensnr, '^[\t-\r\x{85}\pZ]*([0-9]{1,9})[\t-\r\x{85}\pZ]*$', 1)
                 AS INTEGER) NULLS LAST, text_id) AS text
    FROM report_texts WHERE fritekst <> '' GROUP BY mate_id, text_kind
)
SELECT mate_id,
       (SELECT text FROM texts t WHERE t.mate_id = m.mate_id AND text_kind = 'MAKR') AS gross_text,
       (SELECT text FROM texts t WHERE t.mate_id = m.mate_id AND text_kind = 'MIKR') AS microscopy_text,
       (SELECT text FROM texts t WHERE t.mate_id = m.mate_id AND text_kind = 'KONK') AS conclusion_text,
       (SELECT string_agg(code, ' ' ORDER BY place NULLS LAST, diag_id)
        FROM codes c WHERE c.mate_id = m.mate_id) AS codes
FROM materials m
