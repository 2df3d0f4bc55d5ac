-- with: date_texts, examinations
SELECT s.rekv_id, s.received_on AS screened_on,
       first(later.rekv_id ORDER BY later.received_on, later.rekv_id) AS next_rekv_id,
       (min(later.received_on) - s.received_on)::INTEGER AS days_until
FROM examinations s
LEFT JOIN examinations later ON later.person = s.person AND later.received_on > s.received_on
WHERE s.person IS NOT NULL AND s.received_on IS NOT NULL
  AND regexp_matches(s.folkeund, '[^\t-\r\x{85}\pZ]')
GROUP BY s.rekv_id, s.received_on
