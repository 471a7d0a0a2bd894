-- Account and the tokens after it, for lines with at least one token.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS text
  FROM login_feed WHERE value IS NOT NULL),
tok AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN text = '' THEN ['']
              WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS t
  FROM msgs)
SELECT "partition", "offset", "timestamp", t[1] AS account, t[2:] AS ips
FROM tok WHERE len(t) >= 1
