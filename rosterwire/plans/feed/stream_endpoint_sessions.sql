-- Each endpoint's runs of messages that are at most 30 minutes apart.
WITH messages AS (
    SELECT 1 AS endpoint, seq, enqueued_at FROM queue_text WHERE body <> ''
    UNION ALL
    SELECT 2, seq, enqueued_at FROM queue_bytes WHERE octet_length(body) > 0
), silences AS (
    SELECT *, epoch_us(enqueued_at) - lag(epoch_us(enqueued_at))
        OVER (PARTITION BY endpoint ORDER BY enqueued_at, seq) AS us
    FROM messages
), numbered AS (
    SELECT *, count(*) FILTER (us > 1800000000) OVER (PARTITION BY endpoint ORDER BY enqueued_at, seq) AS session
    FROM silences
)
SELECT endpoint, min(enqueued_at) AS first_at, max(enqueued_at) AS last_at, count(*) AS n_messages
FROM numbered GROUP BY endpoint, session
