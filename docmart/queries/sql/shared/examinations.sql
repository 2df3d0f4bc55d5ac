-- The requisitions with their person, their days of receipt and answer, and whether they have a key.
SELECT r.*,
       nullif(regexp_replace(cprnr, '[\t-\r\x{85}\pZ-]', '', 'g'), '') AS person,
       received.day AS received_on,
       answered.day AS answered_on,
       regexp_matches(r.inst, '[^\t-\r\x{85}\pZ]')
           AND regexp_matches(rekvnr, '[^\t-\r\x{85}\pZ]') AS has_key
FROM requisitions r
JOIN date_texts received ON received.rekv_id = r.rekv_id AND received.column_name = 'modtdato'
JOIN date_texts answered ON answered.rekv_id = r.rekv_id AND answered.column_name = 'svardato'
