-- Each user's non-null messages joined in (ts, seq) order.
WITH m AS (SELECT DISTINCT * FROM user_messages)
SELECT user_name, string_agg(message, '' ORDER BY ts, seq) AS joined
FROM m WHERE message IS NOT NULL GROUP BY user_name
