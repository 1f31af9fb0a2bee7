-- Messages, NULL values and value bytes per topic and UTC hour.
SELECT topic, make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS hour,
       count(*) AS messages, count(*) FILTER (WHERE "value" IS NULL) AS null_values,
       coalesce(sum(octet_length("value")), 0) AS bytes
FROM message_log GROUP BY ALL
