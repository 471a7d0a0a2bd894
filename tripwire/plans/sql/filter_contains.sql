-- Lines containing 'error', case-sensitive.
SELECT seq, value FROM log_lines WHERE contains(value, 'error')
