-- with: date_texts
SELECT rekv_id, rekvdato, modtdato, forlsdato, svardato, suppldato, senedato
FROM requisitions
WHERE rekv_id IN (SELECT rekv_id FROM date_texts WHERE text IS NOT NULL AND day IS NULL)
