-- Strict integer fields of each delivery header (well-formed headers assumed).
WITH {deliveries}
SELECT source, substr(value, 18, 4) AS reporting_system,
       CAST(substr(value, 2, 8) AS INTEGER) AS period_start,
       CAST(substr(value, 10, 8) AS INTEGER) AS period_end,
       CAST(substr(value, 22, 3) AS INTEGER) AS revision,
       CAST(substr(value, 29, 8) AS INTEGER) AS processing_date,
       CAST(substr(value, 37, 4) AS INTEGER) AS processing_time
FROM lines
WHERE line_number = 1 AND length(value) >= 51
  AND trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
