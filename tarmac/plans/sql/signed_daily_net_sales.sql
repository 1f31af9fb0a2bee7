-- Net document amount per issue date and currency, negated where the sign field is '-'.
WITH {deliveries}, {coupons}
SELECT date_of_issue AS DATE_OF_ISSUE, currency, count(*) AS coupons,
       CAST(coalesce(sum(CAST(CASE WHEN sign = '-' THEN -document_amount ELSE document_amount END AS DECIMAL(20, 4))), 0)
            AS DECIMAL(20, 4)) AS net
FROM coupons WHERE date_of_issue IS NOT NULL
GROUP BY date_of_issue, currency
