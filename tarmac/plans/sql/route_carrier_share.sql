-- Marketing carriers' coupon and fare shares on each directed route, ranked by coupons.
WITH {deliveries}, {coupons},
per AS (
    SELECT origin, destination, marketing_carrier AS carrier, count(*) AS coupons,
           CAST(coalesce(sum(CAST(fare AS DECIMAL(20, 4))), 0) AS DECIMAL(20, 4)) AS fare_total
    FROM coupons GROUP BY origin, destination, marketing_carrier
)
SELECT origin, destination, carrier, coupons, sum(coupons) OVER r AS route_coupons,
       coupons / sum(coupons) OVER r AS coupon_share, fare_total,
       CASE WHEN sum(fare_total) OVER r <> 0
            THEN CAST(fare_total AS DOUBLE) / CAST(sum(fare_total) OVER r AS DOUBLE) END AS fare_share,
       CAST(row_number() OVER (PARTITION BY origin, destination
                               ORDER BY coupons DESC, carrier COLLATE "C" ASC NULLS FIRST) AS INTEGER) AS rank
FROM per
WINDOW r AS (PARTITION BY origin, destination)
