-- Commission against fares per selling agency and currency, with the effective rate.
WITH {deliveries}, {coupons},
x AS (
    SELECT c.agency, c.currency, c.fare,
           CASE WHEN regexp_full_match(trim(replace(substr(d.value, 185, 11), chr(160), ' '), ' '),
                                       '[+-]?[0-9]+([.][0-9]+)?')
                THEN CAST(trim(replace(substr(d.value, 185, 11), chr(160), ' '), ' ') AS DOUBLE) END AS commission
    FROM coupons c JOIN details d USING (source, line_number)
),
per AS (
    SELECT agency, currency, count(*) AS coupons, count(*) FILTER (WHERE commission > 0) AS commissioned_coupons,
           CAST(coalesce(sum(CAST(fare AS DECIMAL(20, 4))), 0) AS DECIMAL(20, 4)) AS fare_total,
           CAST(coalesce(sum(CAST(commission AS DECIMAL(20, 4))), 0) AS DECIMAL(20, 4)) AS commission_total
    FROM x GROUP BY agency, currency
)
SELECT *, CASE WHEN fare_total <> 0 THEN CAST(commission_total AS DOUBLE) / CAST(fare_total AS DOUBLE) END
       AS commission_rate
FROM per
