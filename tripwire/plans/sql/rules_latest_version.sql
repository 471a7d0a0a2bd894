-- Rules of each rule set's highest version, one row per rule name.
WITH r AS (SELECT DISTINCT * FROM rule_versions),
top AS (SELECT *, max(version) OVER (PARTITION BY rule_set) AS mx FROM r),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY rule_set, rule_name ORDER BY rule_id) AS rn
  FROM top WHERE version = mx)
SELECT rule_set, version, rule_name, fact_schema, condition, message FROM ranked WHERE rn = 1
