-- Coupons, distinct tickets, fare total and refund coupons per validating carrier and month.
WITH {deliveries}, {coupons}
SELECT validating_carrier AS carrier, month, count(*) AS coupons, count(DISTINCT ticket) AS tickets,
       sum(CAST(fare AS DECIMAL(20, 4))) AS fare_total,
       count(*) FILTER (WHERE sign = '-') AS refund_coupons
FROM coupons GROUP BY validating_carrier, month
