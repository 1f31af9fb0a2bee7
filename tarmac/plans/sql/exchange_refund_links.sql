-- Distinct (ticket, original ticket) links with transaction codes and the original's earliest issue.
WITH {deliveries}, {coupons},
x AS (
    SELECT c.ticket, trim(replace(substr(value, 311, 19), chr(160), ' '), ' ') AS original, trim(replace(substr(value, 76, 1), chr(160), ' '), ' ') AS code, c.date_of_issue
    FROM coupons c JOIN details d USING (source, line_number)
),
links AS (
    SELECT ticket, original, list_sort(list(DISTINCT code)) AS codes FROM x WHERE length(original) > 0
    GROUP BY ticket, original
),
originals AS (SELECT ticket, min(date_of_issue) AS issue FROM x GROUP BY ticket)
SELECT l.ticket AS TICKET_ID, l.original AS ORIGINAL_TICKET_ID, l.codes, o.ticket IS NOT NULL AS original_found,
       o.issue AS original_issue
FROM links l LEFT JOIN originals o ON o.ticket = l.original
