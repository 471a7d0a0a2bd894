-- Each account's distinct IPs per 30 s window sliding every 10 s.
WITH tok AS (
  SELECT "timestamp" AS ts, string_split(rtrim(decode(value), ' '), ' ') AS t
  FROM login_feed
  WHERE value IS NOT NULL AND rtrim(decode(value), ' ') <> ''),
ips AS (
  SELECT ts, account, ip FROM (
    SELECT ts, t[1] AS account, unnest(t[2:]) AS ip FROM tok WHERE len(t) >= 2)
  WHERE ip <> ''),
win AS (
  SELECT (epoch_us(ts) // 10000000 - r.i) * 10 AS start_s, account, ip
  FROM ips, range(3) AS r(i))
SELECT to_timestamp(start_s) AS window_start, to_timestamp(start_s + 30) AS window_end,
       account, count(DISTINCT ip)::BIGINT AS n_ips, list_sort(list(DISTINCT ip)) AS ips
FROM win
GROUP BY start_s, account
