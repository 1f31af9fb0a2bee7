-- Later lines that are neither details nor trailers, and a blank line 1.
WITH {deliveries}
SELECT source, line_number, value,
       CASE WHEN length(value) = 0 THEN 'empty' WHEN regexp_full_match(value, '[ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*') THEN 'blank' ELSE 'other' END
           AS reason
FROM lines
WHERE (line_number > 1 AND NOT starts_with(value, '2') AND NOT starts_with(value, 'Z'))
   OR (line_number = 1 AND regexp_full_match(value, '[ \t\n\x0B\f\r\x1C-\x1F\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*'))
