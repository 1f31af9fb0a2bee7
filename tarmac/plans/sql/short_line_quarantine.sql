-- Non-blank line 1 under 51 characters ('header') and '2' lines under 638 characters ('detail').
WITH {deliveries},
k AS (
    SELECT source, line_number, value,
           CASE WHEN line_number = 1 AND NOT regexp_full_match(value, '[ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*') AND length(value) < 51 THEN 'header'
                WHEN starts_with(value, '2') AND length(value) < 638 THEN 'detail' END AS kind
    FROM lines
)
SELECT source, line_number, kind, CAST(length(value) AS INTEGER) AS length, value FROM k WHERE kind IS NOT NULL
