-- Lines of each delivery counted by kind; blank means only spaces, tabs and line breaks.
WITH {deliveries},
k AS (
    SELECT source,
           count(*) AS lines,
           max(CASE WHEN line_number = 1 AND trim(value, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) <> ''
                    THEN 1 ELSE 0 END) AS header,
           count(*) FILTER (WHERE starts_with(value, '2') AND length(value) >= 638) AS details,
           count(*) FILTER (WHERE starts_with(value, '2') AND length(value) < 638) AS short_details,
           count(*) FILTER (WHERE starts_with(value, '2') AND length(value) > 638) AS long_details,
           count(*) FILTER (WHERE starts_with(value, 'Z')) AS trailers,
           count(*) FILTER (WHERE line_number > 1 AND NOT starts_with(value, '2') AND NOT starts_with(value, 'Z')) AS dropped
    FROM lines GROUP BY source
)
SELECT d.source, coalesce(lines, 0) AS lines, CAST(coalesce(header, 0) AS INTEGER) AS header,
       coalesce(details, 0) AS details, coalesce(short_details, 0) AS short_details,
       coalesce(long_details, 0) AS long_details, coalesce(trailers, 0) AS trailers, coalesce(dropped, 0) AS dropped
FROM deliveries d LEFT JOIN k USING (source)
