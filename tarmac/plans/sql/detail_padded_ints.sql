-- Padded integer fields of every detail line; anything but a sign and digits within int range is NULL.
WITH {deliveries},
t AS (
    SELECT source, line_number,
           trim(replace(substr(value, 10, 6), chr(160), ' '), ' ') AS m, trim(replace(substr(value, 344, 1), chr(160), ' '), ' ') AS cn, trim(replace(substr(value, 461, 3), chr(160), ' '), ' ') AS sf, trim(replace(substr(value, 464, 3), chr(160), ' '), ' ') AS sb,
           trim(replace(substr(value, 467, 3), chr(160), ' '), ' ') AS se, trim(replace(substr(value, 472, 5), chr(160), ' '), ' ') AS co, trim(replace(substr(value, 633, 1), chr(160), ' '), ' ') AS sc
    FROM details
)
SELECT source, line_number,
       CASE WHEN regexp_full_match(m, '[+-]?[0-9]+') THEN TRY_CAST(m AS INTEGER) END AS "445_MONTH",
       CASE WHEN regexp_full_match(cn, '[+-]?[0-9]+') THEN TRY_CAST(cn AS INTEGER) END AS COUPON_NUMBER,
       CASE WHEN regexp_full_match(sf, '[+-]?[0-9]+') THEN TRY_CAST(sf AS INTEGER) END AS SEATS_IN_FIRST_CLASS,
       CASE WHEN regexp_full_match(sb, '[+-]?[0-9]+') THEN TRY_CAST(sb AS INTEGER) END AS SEATS_IN_BUSINESS_CLASS,
       CASE WHEN regexp_full_match(se, '[+-]?[0-9]+') THEN TRY_CAST(se AS INTEGER) END AS SEATS_IN_ECONOMY_CLASS,
       CASE WHEN regexp_full_match(co, '[+-]?[0-9]+') THEN TRY_CAST(co AS INTEGER) END AS COUNTER,
       CASE WHEN regexp_full_match(sc, '[+-]?[0-9]+') THEN TRY_CAST(sc AS INTEGER) END AS SOURCE_CODE
FROM t
