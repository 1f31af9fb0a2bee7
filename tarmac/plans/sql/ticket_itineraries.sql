-- Each ticket's distinct coupon legs ordered by coupon number, then by leg text.
WITH {deliveries}, {coupons},
legs AS (
    SELECT DISTINCT ticket, coupon_number, origin || '-' || destination AS leg
    FROM coupons WHERE coupon_number IS NOT NULL
)
SELECT ticket AS TICKET_ID, count(DISTINCT coupon_number) AS coupons,
       list(leg ORDER BY coupon_number, leg COLLATE "C") AS itinerary
FROM legs GROUP BY ticket
