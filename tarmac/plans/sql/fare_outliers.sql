-- Details whose fare lies more than three population deviations from their route's mean.
WITH {deliveries}, {coupons},
f AS (SELECT source, line_number, origin, destination, fare FROM coupons WHERE fare IS NOT NULL),
s AS (
    SELECT origin, destination, avg(fare) AS mean, stddev_pop(fare) AS sd FROM f
    GROUP BY origin, destination HAVING count(*) >= 30 AND stddev_pop(fare) > 0
),
z AS (
    SELECT f.source, f.line_number, f.origin, f.destination, f.fare AS FARE_AMOUNT, (f.fare - s.mean) / s.sd AS z
    FROM f JOIN s USING (origin, destination)
)
SELECT * FROM z WHERE abs(z) > 3
