-- with: date_texts, examinations, codes
WITH counted AS (
    SELECT date_trunc('month', received_on)::DATE AS received_month, code,
           count(DISTINCT rekv_id) AS requisition_count
    FROM codes JOIN examinations USING (rekv_id) WHERE received_on IS NOT NULL GROUP BY ALL
)
SELECT received_month, code[1] AS axis,
       (row_number() OVER (PARTITION BY received_month, code[1]
                           ORDER BY requisition_count DESC, code))::INTEGER AS code_rank,
       code, requisition_count
FROM counted
QUALIFY code_rank <= 10
