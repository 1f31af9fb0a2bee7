-- Per reporting system and period, the delivery with the highest revision and latest processing stamp.
WITH {deliveries},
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
ranked AS (
    SELECT *, count(*) OVER (PARTITION BY reporting_system, period_start, period_end) AS deliveries,
           row_number() OVER (PARTITION BY reporting_system, period_start, period_end
                              ORDER BY revision DESC, processing_date DESC, processing_time DESC,
                                       source COLLATE "C") AS r
    FROM headers
)
SELECT reporting_system, period_start, period_end, source, revision, deliveries FROM ranked WHERE r = 1
