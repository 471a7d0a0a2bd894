-- One row per token with its 1-based position.
WITH tok AS (
  SELECT seq,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM log_lines)
SELECT seq, i::INTEGER AS pos, t[i] AS token
FROM tok, range(1, len(t) + 1) AS r(i)
