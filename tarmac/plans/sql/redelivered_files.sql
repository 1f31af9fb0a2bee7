-- Deliveries with the same number of lines and equal values at every line number.
WITH {deliveries},
content AS (
    SELECT source, count(*) AS n, string_agg(CAST(line_number AS VARCHAR) || ':' || md5(value), '|' ORDER BY line_number)
           AS body
    FROM lines GROUP BY source
),
grouped AS (
    SELECT source, min(source COLLATE "C") OVER (PARTITION BY n, body) AS group_first,
           count(*) OVER (PARTITION BY n, body) AS copies
    FROM content
)
SELECT source, group_first, copies FROM grouped WHERE copies >= 2
