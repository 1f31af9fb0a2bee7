-- Coupons per marketing carrier by dominant cabin class.
WITH {deliveries}, {coupons}
SELECT marketing_carrier AS carrier,
       count(*) FILTER (WHERE cabin = 'Y') AS y, count(*) FILTER (WHERE cabin = 'C') AS c,
       count(*) FILTER (WHERE cabin = 'F') AS f, count(*) FILTER (WHERE cabin = 'W') AS w,
       count(*) FILTER (WHERE cabin NOT IN ('Y', 'C', 'F', 'W')) AS other, count(*) AS total
FROM coupons GROUP BY marketing_carrier
