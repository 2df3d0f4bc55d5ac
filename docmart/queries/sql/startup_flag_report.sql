SELECT upper(regexp_extract(line, ' Setting (\w+)=', 1)) AS flag,
       regexp_extract(line, '(?s) Setting \w+=(.*)', 1) AS value_text,
       lower(value_text) IN ('1', 'true', 'yes') AS is_on, count(DISTINCT line_id) AS line_count
FROM log_lines
WHERE log_name = 'startup' AND regexp_matches(line, '^[^ ]+ Setting \w+=')
GROUP BY flag, value_text
