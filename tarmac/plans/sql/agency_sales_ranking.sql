-- Distinct tickets and document amount per agency, dense-ranked by amount.
WITH {deliveries}, {coupons},
per AS (
    SELECT agency, count(DISTINCT ticket) AS tickets,
           coalesce(sum(CAST(document_amount AS DECIMAL(20, 4))), 0) AS amount
    FROM coupons GROUP BY agency
)
SELECT agency, tickets, CAST(amount AS DECIMAL(20, 4)) AS amount,
       CAST(dense_rank() OVER (ORDER BY amount DESC) AS INTEGER) AS rank
FROM per
