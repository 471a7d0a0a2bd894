-- Characters [58, 62) replaced by '12354'; null when shorter than 58.
SELECT seq,
       CASE WHEN length(value) < 58 THEN NULL
            ELSE substring(value, 1, 58) || '12354' || substring(value, 63) END AS replaced
FROM log_lines
