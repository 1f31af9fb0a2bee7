-- Flight number fields left-padded with zeros to at least four characters; blank is NULL.
WITH {deliveries},
t AS (SELECT source, line_number, trim(replace(substr(value, 381, 5), chr(160), ' '), ' ') AS fn, trim(replace(substr(value, 620, 5), chr(160), ' '), ' ') AS ofn FROM details)
SELECT source, line_number,
       CASE WHEN length(fn) > 0 THEN lpad(fn, CAST(greatest(4, length(fn)) AS INTEGER), '0') END AS FLIGHT_NUMBER,
       CASE WHEN length(ofn) > 0 THEN lpad(ofn, CAST(greatest(4, length(ofn)) AS INTEGER), '0') END AS OPERATING_CARRIER_FLIGHT_NUMBER
FROM t
