header_order AS (
    SELECT source, CAST(substr(value, 10, 8) AS INTEGER) AS period_end, CAST(substr(value, 22, 3) AS INTEGER) AS revision,
           CAST(substr(value, 29, 8) AS INTEGER) AS processing_date, CAST(substr(value, 37, 4) AS INTEGER) AS processing_time
    FROM lines
    WHERE line_number = 1 AND length(value) >= 51
      AND trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
),
latest_coupons AS (
    SELECT * FROM (
        SELECT c.*, d.value, row_number() OVER (
                   PARTITION BY c.ticket, c.coupon_number
                   ORDER BY h.source IS NOT NULL DESC, h.period_end DESC, h.revision DESC, h.processing_date DESC,
                            h.processing_time DESC, c.source COLLATE "C" DESC, c.line_number DESC) AS age
        FROM coupons c JOIN details d USING (source, line_number) LEFT JOIN header_order h ON h.source = c.source
        WHERE c.coupon_number IS NOT NULL)
    WHERE age = 1
)
