-- The ten amount fields of every detail line: sign, digits, optional point and digits; else NULL.
WITH {deliveries},
t AS (
    SELECT source, line_number,
           trim(replace(substr(value, 151, 11), chr(160), ' '), ' ') AS a1, trim(replace(substr(value, 163, 11), chr(160), ' '), ' ') AS a2, trim(replace(substr(value, 174, 11), chr(160), ' '), ' ') AS a3, trim(replace(substr(value, 185, 11), chr(160), ' '), ' ') AS a4, trim(replace(substr(value, 196, 11), chr(160), ' '), ' ') AS a5,
           trim(replace(substr(value, 207, 33), chr(160), ' '), ' ') AS a6, trim(replace(substr(value, 395, 11), chr(160), ' '), ' ') AS a7, trim(replace(substr(value, 406, 10), chr(160), ' '), ' ') AS a8, trim(replace(substr(value, 544, 11), chr(160), ' '), ' ') AS a9, trim(replace(substr(value, 572, 11), chr(160), ' '), ' ') AS a10
    FROM details
)
SELECT source, line_number,
       CASE WHEN regexp_full_match(a1, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a1 AS DOUBLE) END AS FARE_AMOUNT, CASE WHEN regexp_full_match(a2, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a2 AS DOUBLE) END AS NET_FARE_AMOUNT, CASE WHEN regexp_full_match(a3, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a3 AS DOUBLE) END AS TICKET_DOCUMENT_AMOUNT,
       CASE WHEN regexp_full_match(a4, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a4 AS DOUBLE) END AS COMMISSION_AMOUNT, CASE WHEN regexp_full_match(a5, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a5 AS DOUBLE) END AS SUPPLEMENTARY_AMOUNT, CASE WHEN regexp_full_match(a6, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a6 AS DOUBLE) END AS TAX_AMOUNT,
       CASE WHEN regexp_full_match(a7, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a7 AS DOUBLE) END AS ORIGINAL_CURRENCY_FARE_AMOUNT, CASE WHEN regexp_full_match(a8, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a8 AS DOUBLE) END AS EXCHANGE_RATE_APPLIED,
       CASE WHEN regexp_full_match(a9, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a9 AS DOUBLE) END AS TOTAL_BASE_FARE_AMOUNT, CASE WHEN regexp_full_match(a10, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(a10 AS DOUBLE) END AS GLOBAL_INDUSTRY_AVERAGE_FARE
FROM t
