-- Every coupon's latest detail, with its agency's name and city from the latest coupon of the agency.
WITH {deliveries},
{coupons},
{latest_coupons},
ordered AS (
    SELECT l.*, row_number() OVER (
               PARTITION BY agency
               ORDER BY h.source IS NOT NULL DESC, h.period_end DESC, h.revision DESC, h.processing_date DESC,
                        h.processing_time DESC, l.source COLLATE "C" DESC, l.line_number DESC) AS agency_age
    FROM latest_coupons l LEFT JOIN header_order h ON h.source = l.source
),
agencies AS (
    SELECT agency, trim(replace(substr(value, 477, 50), chr(160), ' '), ' ') AS agency_name,
           trim(replace(substr(value, 585, 25), chr(160), ' '), ' ') AS agency_city
    FROM ordered WHERE agency_age = 1
)
SELECT ticket AS TICKET_ID, coupon_number AS COUPON_NUMBER, agency, agency_name, agency_city, validating_carrier AS carrier,
       origin, destination, date_of_issue AS issue_date, fare AS FARE_AMOUNT
FROM latest_coupons JOIN agencies USING (agency)
