-- Rows of log_lines.
SELECT count(*)::BIGINT AS n_rows FROM log_lines
