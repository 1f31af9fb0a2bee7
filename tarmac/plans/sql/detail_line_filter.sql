-- Lines of deliveries starting with '2'.
WITH {deliveries}
SELECT source, line_number, value FROM lines WHERE starts_with(value, '2')
