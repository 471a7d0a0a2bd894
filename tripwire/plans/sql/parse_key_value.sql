-- Key and value: the first two tokens of lines with at least two.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS text
  FROM login_feed WHERE value IS NOT NULL),
tok AS (
  SELECT "partition", "offset",
         CASE WHEN text = '' THEN ['']
              WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(text, ' '), ' ') END AS t
  FROM msgs)
SELECT "partition", "offset", t[1] AS "key", t[2] AS value FROM tok WHERE len(t) >= 2
