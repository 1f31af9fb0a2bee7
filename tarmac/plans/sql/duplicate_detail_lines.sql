-- Groups of identical '2' lines within one delivery.
WITH {deliveries}
SELECT source, min(line_number) AS first_line_number, count(*) AS occurrences,
       list_sort(list(line_number)) AS line_numbers
FROM lines WHERE starts_with(value, '2')
GROUP BY source, value HAVING count(*) >= 2
