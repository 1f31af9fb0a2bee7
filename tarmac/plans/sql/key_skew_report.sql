-- Ten most frequent non-NULL keys per topic with their share of all the topic's messages.
WITH totals AS (SELECT topic, count(*) AS n FROM message_log GROUP BY topic),
keys AS (
    SELECT topic, "key", count(*) AS messages FROM message_log WHERE "key" IS NOT NULL GROUP BY topic, "key"
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, "key") AS r FROM keys
)
SELECT r.topic, CAST(r.r AS INTEGER) AS rank, r."key", r.messages, r.messages / t.n AS share
FROM ranked r JOIN totals t USING (topic) WHERE r.r <= 10
