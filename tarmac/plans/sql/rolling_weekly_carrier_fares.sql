-- Daily fare per validating carrier and the sum over that day and the six before it.
WITH {deliveries}, {coupons},
daily AS (
    SELECT validating_carrier AS carrier, date_of_issue AS day,
           CAST(coalesce(sum(CAST(fare AS DECIMAL(20, 4))), 0) AS DECIMAL(20, 4)) AS day_fare
    FROM coupons WHERE date_of_issue IS NOT NULL
    GROUP BY validating_carrier, date_of_issue
)
SELECT carrier, day, day_fare,
       CAST(sum(day_fare) OVER (PARTITION BY carrier ORDER BY day
                                RANGE BETWEEN INTERVAL 6 DAY PRECEDING AND CURRENT ROW) AS DECIMAL(22, 4)) AS week_fare
FROM daily
