-- Every detail with its delivery's header fields (NULL when the delivery has no header).
WITH {deliveries},
headers AS (
    SELECT source, substr(value, 18, 4) AS reporting_system,
           CAST(substr(value, 2, 8) AS INTEGER) AS period_start,
           CAST(substr(value, 10, 8) AS INTEGER) AS period_end,
           CAST(substr(value, 22, 3) AS INTEGER) AS revision
    FROM lines
    WHERE line_number = 1 AND length(value) >= 51
      AND trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
)
SELECT d.source, d.line_number, substr(d.value, 21, 19) AS TICKET_ID, h.reporting_system, h.period_start,
       h.period_end, h.revision
FROM details d LEFT JOIN headers h ON h.source = d.source
