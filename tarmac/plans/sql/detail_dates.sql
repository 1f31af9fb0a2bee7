-- The five yyyyMMdd date fields of every detail line; impossible or non-digit dates are NULL.
WITH {deliveries}
SELECT source, line_number,
       CASE WHEN regexp_full_match(substr(value, 2, 8), '[0-9]{8}') THEN CAST(TRY_STRPTIME(substr(value, 2, 8), '%Y%m%d') AS DATE) END AS PROCESSING_PERIOD_ENDING_DATE,
       CASE WHEN regexp_full_match(substr(value, 81, 8), '[0-9]{8}') THEN CAST(TRY_STRPTIME(substr(value, 81, 8), '%Y%m%d') AS DATE) END AS DATE_OF_ISSUE,
       CASE WHEN regexp_full_match(substr(value, 352, 8), '[0-9]{8}') THEN CAST(TRY_STRPTIME(substr(value, 352, 8), '%Y%m%d') AS DATE) END AS FLIGHT_DATE,
       CASE WHEN regexp_full_match(substr(value, 365, 8), '[0-9]{8}') THEN CAST(TRY_STRPTIME(substr(value, 365, 8), '%Y%m%d') AS DATE) END AS FLIGHT_ARRIVAL_DATE,
       CASE WHEN regexp_full_match(substr(value, 416, 8), '[0-9]{8}') THEN CAST(TRY_STRPTIME(substr(value, 416, 8), '%Y%m%d') AS DATE) END AS DATE_OF_EXCHANGE_RATE_APPLICATION
FROM details
