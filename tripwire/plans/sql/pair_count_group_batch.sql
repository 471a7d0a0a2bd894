-- Messages per user and the user's non-null messages, sorted.
WITH m AS (SELECT DISTINCT * FROM user_messages)
SELECT user_name, count(*)::BIGINT AS n_messages,
       list_sort(coalesce(list(message) FILTER (WHERE message IS NOT NULL), [])) AS messages
FROM m GROUP BY user_name
