-- Hours from the end of each delivery's reporting period to its arrival in landing.
WITH {deliveries},
h AS (
    SELECT source, substr(value, 18, 4) AS reporting_system, CAST(substr(value, 22, 3) AS INTEGER) AS revision,
           CAST(strptime(substr(value, 10, 8), '%Y%m%d') AS DATE) AS period_end
    FROM lines
    WHERE line_number = 1 AND length(value) >= 51 AND NOT regexp_full_match(value, '[ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*')
)
SELECT h.source, h.reporting_system, h.revision, h.period_end, d.modified_at,
       (epoch_us(d.modified_at) - epoch_us(CAST(h.period_end AS TIMESTAMP))) / 3.6e9 AS lag_hours
FROM h JOIN deliveries d USING (source)
