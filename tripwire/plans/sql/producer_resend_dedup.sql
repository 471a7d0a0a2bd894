-- Of messages equal in key, value and create time, the first position.
WITH msgs AS (SELECT DISTINCT * FROM login_feed),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY "key", value, "timestamp" ORDER BY "partition", "offset") AS rn
  FROM msgs)
SELECT topic, "partition", "offset", "timestamp", decode(value) AS text
FROM ranked WHERE rn = 1
