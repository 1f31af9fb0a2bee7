-- Coupons, distinct tickets and mean fare per directed airport pair.
WITH {deliveries},
d AS (
    SELECT trim(replace(substr(value, 345, 3), chr(160), ' '), ' ') AS origin,
           trim(replace(substr(value, 348, 3), chr(160), ' '), ' ') AS destination,
           trim(replace(substr(value, 21, 19), chr(160), ' '), ' ') AS ticket,
           trim(replace(substr(value, 151, 11), chr(160), ' '), ' ') AS t
    FROM details
)
SELECT origin, destination, count(*) AS coupons, count(DISTINCT ticket) AS tickets,
       avg(CASE WHEN regexp_full_match(t, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(t AS DOUBLE) END) AS avg_fare
FROM d GROUP BY origin, destination
