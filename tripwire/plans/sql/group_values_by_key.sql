-- Every non-null amount of each customer, ascending.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", "timestamp", decode(value) AS text FROM txn_feed),
obj AS (
  SELECT *, text::JSON AS j FROM msgs
  WHERE text IS NOT NULL AND json_valid(text) AND json_type(text::JSON) = 'OBJECT'),
events AS (
  SELECT "partition", "offset", "timestamp" AS ts,
    CASE WHEN json_type(j, '$.id') IN ('BIGINT', 'UBIGINT')
           THEN TRY_CAST(json_extract(j, '$.id')::VARCHAR AS BIGINT)
         WHEN json_type(j, '$.id') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.id'), '[+-]?[0-9]+')
           THEN TRY_CAST(json_extract_string(j, '$.id') AS BIGINT) END AS customer_id,
    CASE WHEN json_type(j, '$.amount') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
           THEN TRY_CAST(json_extract(j, '$.amount')::VARCHAR AS DOUBLE)
         WHEN json_type(j, '$.amount') = 'VARCHAR'
              AND regexp_full_match(json_extract_string(j, '$.amount'),
                                    '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
           THEN TRY_CAST(json_extract_string(j, '$.amount') AS DOUBLE) END AS total_amount
  FROM obj)
SELECT customer_id, list_sort(coalesce(list(total_amount) FILTER (WHERE total_amount IS NOT NULL), [])) AS amounts FROM events GROUP BY customer_id
