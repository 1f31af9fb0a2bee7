-- Messages more than five minutes behind the largest earlier timestamp of their partition.
WITH m AS (
    SELECT topic, "partition", "offset", "timestamp",
           max("timestamp") OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS high
    FROM message_log
)
SELECT topic, "partition", "offset", "timestamp",
       (epoch_us(high) - epoch_us("timestamp")) / 1e6 AS lateness_seconds
FROM m WHERE (epoch_us(high) - epoch_us("timestamp")) / 1e6 > 300
