-- Coupons, tickets, fare and codeshare coupons per directed route and flight month.
WITH {deliveries}, {coupons},
x AS (
    SELECT c.origin, c.destination, c.ticket, c.fare, c.marketing_carrier,
           trim(replace(substr(d.value, 470, 2), chr(160), ' '), ' ') AS operating_carrier,
           CASE WHEN regexp_full_match(substr(d.value, 352, 8), '[0-9]{8}')
                THEN date_trunc('month', CAST(TRY_STRPTIME(substr(d.value, 352, 8), '%Y%m%d') AS DATE)) END AS month
    FROM coupons c JOIN details d USING (source, line_number)
)
SELECT origin, destination, CAST(month AS DATE) AS month, count(*) AS coupons, count(DISTINCT ticket) AS tickets,
       CAST(coalesce(sum(CAST(fare AS DECIMAL(20, 4))), 0) AS DECIMAL(20, 4)) AS fare_total,
       count(*) FILTER (WHERE length(operating_carrier) > 0 AND operating_carrier <> marketing_carrier)
           AS codeshare_coupons
FROM x GROUP BY origin, destination, month
