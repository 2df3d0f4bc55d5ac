-- with: date_texts, examinations
WITH versions AS (
    SELECT * FROM requisitions WHERE rekv_id IN (SELECT rekv_id FROM examinations WHERE has_key)
)
SELECT rekv_id, column_name, lag(rekv_id) OVER earlier AS previous_rekv_id, inst, rekvnr,
       lag(new_value) OVER earlier AS old_value, new_value
FROM versions UNPIVOT INCLUDE NULLS (
    new_value FOR column_name IN (COLUMNS(* EXCLUDE (rekv_id, dset_id, inst, rekvnr)))
)
WINDOW earlier AS (PARTITION BY inst, rekvnr, column_name ORDER BY rekv_id)
QUALIFY previous_rekv_id IS NOT NULL AND coalesce(old_value, '') <> coalesce(new_value, '')
