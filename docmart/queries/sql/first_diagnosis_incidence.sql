-- with: date_texts, examinations, codes
WITH firsts AS (
    SELECT code, date_trunc('month', min(received_on))::DATE AS first_month
    FROM codes JOIN examinations USING (rekv_id)
    WHERE code LIKE 'M%' AND person IS NOT NULL AND received_on IS NOT NULL
    GROUP BY code, person
)
SELECT code, first_month, count(*) AS new_persons,
       (sum(count(*)) OVER (PARTITION BY code ORDER BY first_month))::BIGINT AS persons_so_far
FROM firsts GROUP BY code, first_month
