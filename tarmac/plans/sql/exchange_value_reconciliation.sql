-- Exchanged tickets against the tickets they replace: coupon counts, document totals and the change.
-- A coupon seen in several deliveries counts once, with the amount of the last-arrived delivery.
WITH {deliveries}, {coupons},
x AS (
    SELECT c.ticket, c.coupon_number, c.document_amount, c.source, c.line_number, d.modified_at,
           CASE WHEN trim(replace(substr(l.value, 76, 1), chr(160), ' '), ' ') = 'E'
                 AND length(trim(replace(substr(l.value, 311, 19), chr(160), ' '), ' ')) > 0
                THEN trim(replace(substr(l.value, 311, 19), chr(160), ' '), ' ') END AS original
    FROM coupons c JOIN details l USING (source, line_number) JOIN deliveries d USING (source)
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY ticket, coupon_number
                                 ORDER BY modified_at DESC, source COLLATE "C" DESC, line_number DESC) AS r
    FROM x
),
per_ticket AS (
    SELECT ticket, count(*) AS coupons, CAST(sum(CAST(document_amount AS DECIMAL(20, 4))) AS DECIMAL(20, 4)) AS total
    FROM ranked WHERE r = 1 GROUP BY ticket
),
links AS (SELECT DISTINCT ticket, original FROM x WHERE original IS NOT NULL),
j AS (
    SELECT l.ticket, l.original, n.coupons, n.total, o.ticket IS NOT NULL AS found, o.coupons AS original_coupons,
           o.total AS original_total, CAST(n.total - o.total AS DECIMAL(21, 4)) AS change
    FROM links l JOIN per_ticket n ON n.ticket = l.ticket LEFT JOIN per_ticket o ON o.ticket = l.original
)
SELECT ticket AS TICKET_ID, original AS ORIGINAL_TICKET_ID, coupons, total AS document_total, found AS original_found,
       original_coupons, original_total AS original_document_total, change AS value_change,
       CASE WHEN change < 0 THEN 'lost' WHEN change > 0 THEN 'created' WHEN change = 0 THEN 'even' END AS outcome
FROM j
