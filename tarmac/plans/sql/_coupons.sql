coupon_slices AS (
    SELECT source, line_number,
           substr(value, 21, 19) AS ticket_raw,
           trim(replace(substr(value, 16, 5), chr(160), ' '), ' ') AS validating_carrier,
           trim(replace(substr(value, 10, 6), chr(160), ' '), ' ') AS month_text,
           trim(replace(substr(value, 21, 19), chr(160), ' '), ' ') AS ticket,
           trim(replace(substr(value, 55, 8), chr(160), ' '), ' ') AS agency,
           trim(replace(substr(value, 151, 11), chr(160), ' '), ' ') AS fare_text,
           trim(replace(substr(value, 174, 11), chr(160), ' '), ' ') AS document_text,
           trim(replace(substr(value, 241, 4), chr(160), ' '), ' ') AS currency,
           trim(replace(substr(value, 245, 2), chr(160), ' '), ' ') AS sign,
           substr(value, 81, 8) AS issue_text,
           trim(replace(substr(value, 342, 2), chr(160), ' '), ' ') AS coupon_total_text,
           trim(replace(substr(value, 344, 1), chr(160), ' '), ' ') AS coupon_number_text,
           trim(replace(substr(value, 345, 3), chr(160), ' '), ' ') AS origin,
           trim(replace(substr(value, 348, 3), chr(160), ' '), ' ') AS destination,
           trim(replace(substr(value, 378, 3), chr(160), ' '), ' ') AS marketing_carrier,
           trim(replace(substr(value, 583, 2), chr(160), ' '), ' ') AS cabin
    FROM details
),
coupons AS (
    SELECT source, line_number, ticket_raw, validating_carrier, ticket, agency, currency, sign,
           origin, destination, marketing_carrier, cabin,
           CASE WHEN regexp_full_match(month_text, '[+-]?[0-9]+') THEN TRY_CAST(month_text AS INTEGER) END AS month,
           CASE WHEN regexp_full_match(fare_text, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(fare_text AS DOUBLE) END AS fare,
           CASE WHEN regexp_full_match(document_text, '[+-]?[0-9]+([.][0-9]+)?') THEN CAST(document_text AS DOUBLE) END
               AS document_amount,
           CASE WHEN regexp_full_match(issue_text, '[0-9]{8}') THEN CAST(TRY_STRPTIME(issue_text, '%Y%m%d') AS DATE) END
               AS date_of_issue,
           CASE WHEN regexp_full_match(coupon_total_text, '[+-]?[0-9]+') THEN TRY_CAST(coupon_total_text AS INTEGER) END
               AS coupon_total,
           CASE WHEN regexp_full_match(coupon_number_text, '[+-]?[0-9]+') THEN TRY_CAST(coupon_number_text AS INTEGER) END
               AS coupon_number
    FROM coupon_slices
)
