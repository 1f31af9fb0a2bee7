-- Details whose fare differs from original-currency fare times rate by more than one percent.
WITH {deliveries},
t AS (
    SELECT source, line_number,
           trim(replace(substr(value, 151, 11), chr(160), ' '), ' ') AS f,
           trim(replace(substr(value, 395, 11), chr(160), ' '), ' ') AS o,
           trim(replace(substr(value, 406, 10), chr(160), ' '), ' ') AS r
    FROM details
),
v AS (
    SELECT source, line_number,
           CASE WHEN regexp_full_match(f, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(f AS DOUBLE) END AS fare,
           CASE WHEN regexp_full_match(o, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(o AS DOUBLE) END AS orig,
           CASE WHEN regexp_full_match(r, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(r AS DOUBLE) END AS rate
    FROM t
),
c AS (
    SELECT source, line_number, fare AS FARE_AMOUNT, orig * rate AS converted,
           abs(orig * rate - fare) / greatest(abs(fare), 0.01) AS rel_diff
    FROM v WHERE fare IS NOT NULL AND orig IS NOT NULL AND rate IS NOT NULL
)
SELECT * FROM c WHERE rel_diff > 0.01
