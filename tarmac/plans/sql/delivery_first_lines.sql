-- The physical first line of each delivery with lines.
WITH {deliveries}
SELECT source, arg_min(value, line_number) AS first_line FROM lines GROUP BY source
