-- Java split(" "): '' gives [''], only spaces give [], trailing empties dropped.
SELECT seq,
       CASE WHEN value = '' THEN ['']
            WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
            ELSE string_split(rtrim(value, ' '), ' ') END AS tokens
FROM log_lines
