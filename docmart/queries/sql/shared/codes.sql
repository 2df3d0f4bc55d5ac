-- The diagnoses that have a code, with their position (null if it is no number) and requisition.
SELECT diag_id, mate_id, rekv_id,
       upper(regexp_replace(snomedkode, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')) AS code,
       try_cast(regexp_extract(sekvensnr, '^[\t-\r\x{85}\pZ]*([0-9]{1,9})[\t-\r\x{85}\pZ]*$', 1)
                AS INTEGER) AS place
FROM diagnoses LEFT JOIN materials USING (mate_id)
WHERE regexp_matches(snomedkode, '[^\t-\r\x{85}\pZ]')
