-- One row per requisition and date column: the text, the day it names and its display form.
SELECT rekv_id, inst, column_name, text,
       CASE WHEN regexp_full_match(digits, '[0-9]{8}') AND digits NOT LIKE '%0000'
            THEN try_cast(concat_ws('-', digits[5:8], digits[3:4], digits[1:2]) AS DATE) END AS day,
       CASE WHEN regexp_full_match(text, '[0-9]{8}')
            THEN concat_ws('-', text[1:2], text[3:4], text[5:8]) END AS shown
FROM (
    SELECT *, regexp_replace(text, '[ ./-]', '', 'g') AS digits
    FROM requisitions UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (rekvdato, modtdato, forlsdato, svardato, suppldato, senedato)
    )
)
