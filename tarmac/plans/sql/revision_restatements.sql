-- Deliveries of each reporting period in revision order with detail and fare changes.
WITH {deliveries}, {coupons},
headers AS (
    SELECT source, substr(value, 18, 4) AS reporting_system,
           CAST(substr(value, 2, 8) AS INTEGER) AS period_start,
           CAST(substr(value, 10, 8) AS INTEGER) AS period_end,
           CAST(substr(value, 22, 3) AS INTEGER) AS revision,
           CAST(substr(value, 29, 8) AS INTEGER) AS processing_date,
           CAST(substr(value, 37, 4) AS INTEGER) AS processing_time
    FROM lines
    WHERE line_number = 1 AND length(value) >= 51
      AND trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
),
per AS (
    SELECT source, count(*) AS details, sum(CAST(fare AS DECIMAL(20, 4))) AS fare FROM coupons GROUP BY source
),
d AS (
    SELECT h.*, coalesce(p.details, 0) AS details, CAST(coalesce(p.fare, 0) AS DECIMAL(20, 4)) AS fare_total
    FROM headers h LEFT JOIN per p USING (source)
)
SELECT reporting_system, period_start, period_end,
       CAST(row_number() OVER w AS INTEGER) AS sequence, source, revision, details, fare_total,
       lag(source) OVER w AS previous_source,
       details - lag(details) OVER w AS detail_change,
       CAST(fare_total - lag(fare_total) OVER w AS DECIMAL(21, 4)) AS fare_change
FROM d
WINDOW w AS (PARTITION BY reporting_system, period_start, period_end
             ORDER BY revision, processing_date, processing_time, source COLLATE "C")
