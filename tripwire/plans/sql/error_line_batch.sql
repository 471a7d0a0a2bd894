-- Lines containing 'error' with '1' appended.
SELECT seq, value, value || '1' AS suffixed FROM log_lines WHERE contains(value, 'error')
