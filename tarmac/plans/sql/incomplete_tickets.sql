-- Tickets whose distinct coupon numbers differ from 1..declared coupon total.
WITH {deliveries}, {coupons},
per AS (
    SELECT ticket AS TICKET_ID, max(coupon_total) AS expected,
           coalesce(list_sort(list(DISTINCT coupon_number) FILTER (WHERE coupon_number IS NOT NULL)), []) AS present
    FROM coupons GROUP BY ticket
)
SELECT TICKET_ID, expected, present FROM per
WHERE expected IS NULL
   OR present <> (CASE WHEN expected >= 1 THEN CAST(range(1, expected + 1) AS INTEGER[]) ELSE CAST([] AS INTEGER[]) END)
