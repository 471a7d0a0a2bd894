-- The first ten lines (by seq) of each one-second batch of arrival time.
SELECT * FROM (
  SELECT to_timestamp(epoch_us(received_at) // 1000000) AS window_start,
         row_number() OVER (PARTITION BY epoch_us(received_at) // 1000000 ORDER BY seq)::INTEGER AS rank,
         seq, value
  FROM log_lines)
WHERE rank <= 10
