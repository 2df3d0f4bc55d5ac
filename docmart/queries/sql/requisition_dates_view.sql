-- with: date_texts
WITH parsed AS (
    SELECT rekv_id,
           map(list(column_name), list(day)) AS day,
           map(list(column_name), list(if(text IS NULL, NULL, day IS NOT NULL))) AS valid
    FROM date_texts GROUP BY rekv_id
)
SELECT requisitions.*,
       day['rekvdato'] AS rekvdato_date, valid['rekvdato'] AS rekvdato_date_valid,
       day['modtdato'] AS modtdato_date, valid['modtdato'] AS modtdato_date_valid,
       day['forlsdato'] AS forlsdato_date, valid['forlsdato'] AS forlsdato_date_valid,
       day['svardato'] AS svardato_date, valid['svardato'] AS svardato_date_valid,
       day['suppldato'] AS suppldato_date, valid['suppldato'] AS suppldato_date_valid,
       day['senedato'] AS senedato_date, valid['senedato'] AS senedato_date_valid
FROM requisitions JOIN parsed USING (rekv_id)
