-- with: date_texts
SELECT inst, column_name,
       count(*) FILTER (text IS NULL) AS null_rows,
       count(*) FILTER (NOT regexp_matches(text, '[^\t-\r\x{85}\pZ]')) AS blank_rows,
       count(day) AS valid_rows,
       count(*) FILTER (day IS NULL AND regexp_matches(text, '[^\t-\r\x{85}\pZ]')) AS invalid_rows,
       count(day) FILTER (shown IS NULL) AS valid_not_shown,
       count(shown) FILTER (day IS NULL) AS shown_not_valid
FROM date_texts
GROUP BY inst, column_name
