-- with: codes
WITH sited AS (
    SELECT mate_id, code, last_value(if(code LIKE 'T%', code, NULL) IGNORE NULLS)
        OVER (PARTITION BY mate_id ORDER BY place NULLS LAST, diag_id) AS site
    FROM codes
)
SELECT coalesce(site, '') AS site_code, code AS finding_code,
       count(*) AS findings, count(DISTINCT mate_id) AS specimens
FROM sited WHERE code LIKE 'M%' GROUP BY ALL
