-- Identical login texts per 30 s window sliding every 10 s; re-sends count.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp" AS ts, decode(value) AS message
  FROM login_feed WHERE value IS NOT NULL),
win AS (
  SELECT (epoch_us(ts) // 10000000 - r.i) * 10 AS start_s, message
  FROM msgs, range(3) AS r(i))
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 30) AS window_end,
       message, count(*)::BIGINT AS n
FROM win
GROUP BY start_s, message
