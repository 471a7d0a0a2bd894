-- Distinct messages per 10 s window of create time.
WITH msgs AS (SELECT DISTINCT topic, "partition", "offset", "timestamp" FROM login_feed)
SELECT to_timestamp(epoch_us("timestamp") // 10000000 * 10) AS window_start,
       to_timestamp(epoch_us("timestamp") // 10000000 * 10 + 10) AS window_end,
       count(*)::BIGINT AS n_messages
FROM msgs
GROUP BY 1, 2
