-- Departure and arrival clock fields split into HH:MM and an AM/PM marker.
WITH {deliveries},
t AS (SELECT source, line_number, trim(replace(substr(value, 360, 5), chr(160), ' '), ' ') AS dep, trim(replace(substr(value, 373, 5), chr(160), ' '), ' ') AS arr FROM details)
SELECT source, line_number,
       CASE WHEN regexp_full_match(dep, '[0-9]{4}[AP]?') THEN substr(dep, 1, 2) || ':' || substr(dep, 3, 2) END
           AS FLIGHT_DEPARTURE_TIME,
       CASE WHEN regexp_full_match(dep, '[0-9]{4}A') THEN 'AM' WHEN regexp_full_match(dep, '[0-9]{4}P') THEN 'PM' END
           AS DEPARTURE_AM_PM,
       CASE WHEN regexp_full_match(arr, '[0-9]{4}[AP]?') THEN substr(arr, 1, 2) || ':' || substr(arr, 3, 2) END
           AS FLIGHT_ARRIVAL_TIME,
       CASE WHEN regexp_full_match(arr, '[0-9]{4}A') THEN 'AM' WHEN regexp_full_match(arr, '[0-9]{4}P') THEN 'PM' END
           AS ARRIVAL_AM_PM
FROM t
