-- Payment messages that are not JSON objects, with the reason.
WITH msgs AS (
  SELECT DISTINCT topic, "partition", "offset", decode(value) AS raw FROM txn_feed)
SELECT topic, "partition", "offset", raw,
       CASE WHEN raw IS NULL THEN 'null_value'
            WHEN NOT json_valid(raw) THEN 'not_json'
            ELSE 'not_object' END AS reason
FROM msgs
WHERE raw IS NULL OR NOT json_valid(raw) OR json_type(raw::JSON) <> 'OBJECT'
