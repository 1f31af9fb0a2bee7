-- Refund share per agency and month scored against agencies with at least 20 coupons that month.
WITH {deliveries}, {coupons},
x AS (
    SELECT c.agency, c.month, c.sign = '-' AS refund,
           length(trim(replace(substr(d.value, 311, 19), chr(160), ' '), ' ')) > 0 AS exchange
    FROM coupons c JOIN details d USING (source, line_number)
),
per AS (
    SELECT agency, month, count(*) AS coupons, count(*) FILTER (WHERE refund) AS refund_coupons,
           count(*) FILTER (WHERE exchange) AS exchange_coupons,
           count(*) FILTER (WHERE refund) / count(*) AS refund_share
    FROM x GROUP BY agency, month
),
peers AS (
    SELECT month, count(*) AS peer_agencies, avg(refund_share) AS peer_mean_share, stddev_pop(refund_share) AS sd
    FROM per WHERE coupons >= 20 GROUP BY month
),
scored AS (
    SELECT p.*, coalesce(q.peer_agencies, 0) AS peer_agencies, q.peer_mean_share,
           CASE WHEN p.coupons >= 20 AND q.sd > 0 THEN (p.refund_share - q.peer_mean_share) / q.sd END AS z
    FROM per p LEFT JOIN peers q ON p.month IS NOT DISTINCT FROM q.month
)
SELECT agency, month, coupons, refund_coupons, exchange_coupons, refund_share, peer_agencies, peer_mean_share, z,
       coalesce(z > 3, false) AS flagged
FROM scored
