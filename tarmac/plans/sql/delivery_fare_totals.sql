-- Detail records and fare total per delivery, empty deliveries included.
WITH {deliveries},
fares AS (
    SELECT source,
           trim(replace(substr(value, 151, 11), chr(160), ' '), ' ') AS t
    FROM details
),
parsed AS (
    SELECT source,
           CASE WHEN regexp_full_match(t, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(t AS DOUBLE) END AS fare
    FROM fares
)
SELECT d.source, count(p.source) AS records,
       CAST(sum(CAST(p.fare AS DECIMAL(18, 4))) AS DECIMAL(20, 4)) AS fare_total
FROM deliveries d LEFT JOIN parsed p USING (source)
GROUP BY d.source
