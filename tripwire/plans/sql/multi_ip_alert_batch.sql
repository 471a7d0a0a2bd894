-- Accounts with two or more distinct IPs per 10-minute window sliding every
-- minute, over login_feed.  Tokens follow Java's split(" "): right-trim
-- spaces, split on single spaces; the account is the first token, IPs the
-- later non-empty tokens.
WITH lines AS (
  SELECT "timestamp" AS ts, decode(value) AS text
  FROM login_feed
  WHERE value IS NOT NULL),
tok AS (
  SELECT ts, string_split(rtrim(text, ' '), ' ') AS t
  FROM lines
  WHERE rtrim(text, ' ') <> ''),
pairs AS (
  SELECT ts, t[1] AS account, unnest(t[2:]) AS ip FROM tok WHERE len(t) >= 2),
ips AS (SELECT * FROM pairs WHERE ip <> ''),
win AS (
  SELECT (epoch_us(ts) // 60000000 - r.i) * 60 AS start_s, account, ip
  FROM ips, range(10) AS r(i))
SELECT to_timestamp(start_s) AS window_start,
       to_timestamp(start_s + 600) AS window_end,
       account,
       count(DISTINCT ip)::BIGINT AS n_ips,
       list_sort(list(DISTINCT ip)) AS ips
FROM win
GROUP BY start_s, account
HAVING count(DISTINCT ip) >= 2
