-- Coupons issued before the start of the period of the delivery that reports them.
WITH {deliveries}, {coupons},
periods AS (
    SELECT source, CAST(strptime(substr(value, 2, 8), '%Y%m%d') AS DATE) AS period_start
    FROM lines
    WHERE line_number = 1 AND length(value) >= 51
      AND trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
)
SELECT c.source, c.line_number, c.ticket_raw AS TICKET_ID, c.date_of_issue AS DATE_OF_ISSUE, p.period_start,
       CAST(date_diff('day', c.date_of_issue, p.period_start) AS INTEGER) AS days_late
FROM coupons c JOIN periods p ON c.source = p.source
WHERE c.date_of_issue < p.period_start
