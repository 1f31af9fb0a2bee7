-- Fares of sold coupons that are neither flown nor returned, before and after each month with a change.
WITH {deliveries},
{coupons},
{latest_coupons},
c AS (
    SELECT ticket, validating_carrier AS carrier, currency, CAST(fare AS DECIMAL(20, 4)) AS fare, date_of_issue AS issued,
           trim(replace(substr(value, 76, 1), chr(160), ' '), ' ') AS code,
           trim(replace(substr(value, 311, 19), chr(160), ' '), ' ') AS original,
           CASE WHEN regexp_full_match(substr(value, 352, 8), '[0-9]{8}')
                THEN CAST(TRY_STRPTIME(substr(value, 352, 8), '%Y%m%d') AS DATE) END AS flight
    FROM latest_coupons
),
ended AS (
    SELECT s.*, (SELECT min(b.issued) FROM c b WHERE b.code IN ('R', 'E') AND b.original <> '' AND b.original = s.ticket
                 AND b.ticket <> s.ticket) AS given_back
    FROM c s WHERE code IN ('I', 'E') AND fare IS NOT NULL AND issued IS NOT NULL AND flight IS NOT NULL
),
changes AS (
    SELECT carrier, currency, date_trunc('month', issued) AS month, fare AS sold, 0 AS flown, 0 AS returned FROM ended
    UNION ALL
    SELECT carrier, currency, date_trunc('month', greatest(issued, flight)), 0, fare, 0 FROM ended
    WHERE given_back IS NULL OR given_back >= flight
    UNION ALL
    SELECT carrier, currency, date_trunc('month', greatest(issued, given_back)), 0, 0, fare FROM ended WHERE given_back < flight
),
months AS (
    SELECT carrier, currency, CAST(month AS DATE) AS month, sum(sold) AS sold, sum(flown) AS flown, sum(returned) AS returned
    FROM changes GROUP BY ALL
),
rolled AS (
    SELECT *, sum(sold - flown - returned) OVER (PARTITION BY carrier, currency ORDER BY month) AS closing FROM months
)
SELECT carrier, currency, month, CAST(closing - sold + flown + returned AS DECIMAL(20, 4)) AS opening,
       CAST(sold AS DECIMAL(20, 4)) AS sold, CAST(flown AS DECIMAL(20, 4)) AS flown,
       CAST(returned AS DECIMAL(20, 4)) AS returned, CAST(closing AS DECIMAL(20, 4)) AS closing
FROM rolled
