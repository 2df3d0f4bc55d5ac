-- with: date_texts, examinations
WITH latest AS (
    SELECT inst, received_on, if(answered_on >= received_on, answered_on - received_on, NULL) AS days
    FROM examinations WHERE has_key
    QUALIFY rekv_id = max(rekv_id) OVER (PARTITION BY inst, rekvnr)
)
SELECT inst, date_trunc('month', received_on)::DATE AS received_month,
       count(*) AS received, count(days) AS answered, avg(days) AS mean_days,
       list(days ORDER BY days NULLS LAST)[(count(days) + 1) // 2]::INTEGER AS median_days,
       list(days ORDER BY days NULLS LAST)[(9 * count(days) + 9) // 10]::INTEGER AS p90_days
FROM latest WHERE received_on IS NOT NULL
GROUP BY ALL
