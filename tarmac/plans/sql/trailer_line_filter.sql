-- Lines of deliveries starting with upper-case 'Z'.
WITH {deliveries}
SELECT source, line_number, value FROM lines WHERE starts_with(value, 'Z')
