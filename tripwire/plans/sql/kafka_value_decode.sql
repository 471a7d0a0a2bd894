-- One row per message position with key and value as text.
SELECT DISTINCT topic, "partition", "offset", "timestamp",
       decode("key") AS key_text, decode(value) AS text
FROM login_feed
