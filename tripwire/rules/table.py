"""Reading and shaping the rule table (all Spark, no driver loops)."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RULE_FIELDS = ["rule_name", "condition", "message", "window_kind", "window_seconds",
               "slide_seconds", "group_keys", "prefilter", "aggregate"]


def distinct_rules(rules: DataFrame) -> DataFrame:
    """One row per (rule_set, version, rule_name).

    Stored copies share ``rule_id``; if two different rows ever named the
    same rule in one version, the lowest ``rule_id`` wins.
    """
    spec = Window.partitionBy("rule_set", "version", "rule_name").orderBy("rule_id")
    return (rules.withColumn("_rn", F.row_number().over(spec))
            .where(F.col("_rn") == 1).drop("_rn"))


def latest_version(rules: DataFrame) -> DataFrame:
    """Rules of each rule set's highest stored version (not validated)."""
    spec = Window.partitionBy("rule_set")
    top = (rules.withColumn("_max", F.max("version").over(spec))
           .where(F.col("version") == F.col("_max")).drop("_max"))
    return distinct_rules(top).select("rule_set", "version", "rule_name",
                                      "fact_schema", "condition", "message")


def assemble(rules: DataFrame) -> DataFrame:
    """One definition per (rule_set, version): schema plus its sorted rules."""
    rows = distinct_rules(rules)
    return (rows.groupBy("rule_set", "version")
            .agg(F.min("published_at").alias("published_at"),
                 F.first("fact_schema", ignorenulls=True).alias("fact_schema"),
                 F.array_sort(F.collect_list(F.struct(*RULE_FIELDS))).alias("rules"))
            .select("rule_set", "version", "published_at", "fact_schema",
                    F.size("rules").cast("int").alias("n_rules"), "rules"))


def activity_intervals(validity: DataFrame) -> DataFrame:
    """When each valid version is in force.

    ``validity`` has rule_set, version, published_at, valid.  A version
    runs from its publication until a higher valid version is published
    after it; one outranked from the start never runs.
    """
    valid = validity.where("valid").select("rule_set", "version", "published_at")
    higher = (Window.partitionBy("rule_set").orderBy(F.col("version").desc())
              .rowsBetween(Window.unboundedPreceding, -1))
    marked = valid.withColumn("_next", F.min("published_at").over(higher))
    return (marked.where(F.col("_next").isNull() | (F.col("_next") > F.col("published_at")))
            .select("rule_set", "version", F.col("published_at").alias("active_from"),
                    F.col("_next").alias("active_until")))
