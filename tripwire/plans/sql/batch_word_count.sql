-- Occurrences of every word over all lines.
WITH tok AS (
  SELECT CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM log_lines)
SELECT word, count(*)::BIGINT AS n FROM (SELECT unnest(t) AS word FROM tok) GROUP BY word
