-- Trailer record count against the number of '2' lines of each delivery.
WITH {deliveries},
k AS (
    SELECT source,
           count(*) FILTER (WHERE starts_with(value, '2')) AS detail_lines,
           count(*) FILTER (WHERE starts_with(value, 'Z')) AS trailers,
           max(CASE WHEN starts_with(value, 'Z')
                     AND regexp_full_match(trim(replace(substr(value, 2, 9), chr(160), ' '), ' '), '[+-]?[0-9]+')
                    THEN TRY_CAST(trim(replace(substr(value, 2, 9), chr(160), ' '), ' ') AS INTEGER) END) AS c
    FROM lines GROUP BY source
)
SELECT source, detail_lines, trailers,
       CASE WHEN trailers = 1 THEN c END AS trailer_count,
       CASE WHEN trailers = 0 THEN 'no_trailer'
            WHEN trailers > 1 THEN 'many_trailers'
            WHEN c IS NULL THEN 'bad_count'
            WHEN c = detail_lines THEN 'ok' ELSE 'mismatch' END AS status
FROM k
