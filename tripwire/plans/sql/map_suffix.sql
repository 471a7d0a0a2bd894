-- Every line with '1' appended.
SELECT seq, value || '1' AS suffixed FROM log_lines
