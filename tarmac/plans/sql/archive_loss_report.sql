-- Messages per partition that a one-value-per-line text archive would lose or alter.
SELECT topic, "partition", count(*) AS messages,
       count(*) FILTER (WHERE value IS NULL) AS null_values,
       count(*) FILTER (WHERE value IS NOT NULL AND try(decode(value)) IS NULL) AS invalid_utf8,
       count(*) FILTER (WHERE value IS NOT NULL AND regexp_matches(hex(value), '^(..)*(0A|0D)')) AS multiline,
       count(*) FILTER (WHERE "key" IS NULL) AS null_keys
FROM message_log GROUP BY topic, "partition"
