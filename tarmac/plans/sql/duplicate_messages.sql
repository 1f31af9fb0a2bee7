-- Messages equal to the previous message of their partition, with the start of their run.
WITH m AS (
    SELECT topic, "partition", "offset", "key", "value",
           lag("key") OVER w AS pk, lag("value") OVER w AS pv, lag("offset") OVER w AS po
    FROM message_log
    WINDOW w AS (PARTITION BY topic, "partition" ORDER BY "offset")
),
f AS (
    SELECT topic, "partition", "offset",
           coalesce(po IS NOT NULL AND "value" IS NOT NULL AND "key" IS NOT DISTINCT FROM pk AND "value" = pv, false) AS rep
    FROM m
),
s AS (
    SELECT *, max(CASE WHEN NOT rep THEN "offset" END) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS first_offset
    FROM f
)
SELECT topic, "partition", "offset", first_offset FROM s WHERE rep
