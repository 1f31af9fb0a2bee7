-- Minutes between the arrival of a ticket's coupon n and the departure of coupon n + 1 at the same airport.
WITH {deliveries},
{coupons},
{latest_coupons},
clocks AS (
    SELECT ticket, coupon_number, origin, destination, substr(value, 352, 8) AS leaves_on, substr(value, 365, 8) AS lands_on,
           trim(replace(substr(value, 360, 5), chr(160), ' '), ' ') AS leaves_at,
           trim(replace(substr(value, 373, 5), chr(160), ' '), ' ') AS lands_at
    FROM latest_coupons
),
moments AS (
    SELECT ticket, coupon_number, origin, destination,
           CASE WHEN regexp_full_match(leaves_on, '[0-9]{8}') AND regexp_full_match(leaves_at, '(0[1-9]|1[0-2])[0-5][0-9][AP]')
                THEN try_strptime(leaves_on || left(leaves_at, 4) || right(leaves_at, 1) || 'M', '%Y%m%d%I%M%p')
                WHEN regexp_full_match(leaves_on, '[0-9]{8}') AND regexp_full_match(leaves_at, '([01][0-9]|2[0-3])[0-5][0-9]')
                THEN try_strptime(leaves_on || leaves_at, '%Y%m%d%H%M') END AS leaves,
           CASE WHEN regexp_full_match(lands_on, '[0-9]{8}') AND regexp_full_match(lands_at, '(0[1-9]|1[0-2])[0-5][0-9][AP]')
                THEN try_strptime(lands_on || left(lands_at, 4) || right(lands_at, 1) || 'M', '%Y%m%d%I%M%p')
                WHEN regexp_full_match(lands_on, '[0-9]{8}') AND regexp_full_match(lands_at, '([01][0-9]|2[0-3])[0-5][0-9]')
                THEN try_strptime(lands_on || lands_at, '%Y%m%d%H%M') END AS lands
    FROM clocks
)
SELECT a.ticket AS TICKET_ID, a.coupon_number AS COUPON_NUMBER, a.destination AS airport,
       date_diff('minute', a.lands, b.leaves) AS ground_minutes
FROM moments a JOIN moments b ON b.ticket = a.ticket AND b.coupon_number = a.coupon_number + 1 AND b.origin = a.destination
WHERE a.destination <> ''
