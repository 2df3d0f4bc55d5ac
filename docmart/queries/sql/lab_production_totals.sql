WITH cells AS (
    SELECT inst, if(mate_id IS NULL, 'DSETREKVLPRP', 'DSETREKVMATELPRP') AS table_name, measure,
           try_cast(regexp_extract(text, '^[\t-\r\x{85}\pZ]*([0-9]{1,9})[\t-\r\x{85}\pZ]*$', 1)
                    AS BIGINT) AS amount
    FROM lab_counts UNPIVOT (
        text FOR measure IN (COLUMNS(* EXCLUDE (lprp_id, rekv_id, mate_id, inst, rekvnr, mattype)))
    )
    WHERE regexp_matches(text, '[^\t-\r\x{85}\pZ]')
)
SELECT inst, table_name, measure, coalesce(sum(amount), 0)::BIGINT AS total,
       count(amount) AS counted_rows, count(*) - count(amount) AS other_rows
FROM cells GROUP BY ALL
