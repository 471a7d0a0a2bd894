"""Jobs over JSON login messages (``json_login_feed``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions import json as J
from tripwire.operators import parse, windows
from tripwire.plans.inputs import json_login_objects
from tripwire.rules.book import RuleBook
from tripwire.rules.fire import fire_sliding
from tripwire.sources.tables import read_table


def parse_json_object(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Each JSON object message as a map of its top-level keys."""
    parsed = json_login_objects(spark, base_dir)
    if strict:
        bad = parsed.rejects.first()
        if bad is not None:
            raise parse.MalformedRecord(f"malformed record: {bad.asDict()}")
    return parsed.rows.select("partition", "offset", "fields")


def filter_has_keys(spark: SparkSession, base_dir: str,
                    keys: tuple[str, ...] = ("userName", "ipAddress")) -> DataFrame:
    """Objects holding every key in ``keys`` (JSON null counts as present)."""
    objects = parse.filter_has_keys(json_login_objects(spark, base_dir).rows, list(keys))
    return parse.select_fields(objects, list(keys), ["partition", "offset"])


def multi_ip_alert_by_region(spark: SparkSession, base_dir: str, size_s: int = 600,
                             slide_s: int = 60, threshold: int = 2) -> DataFrame:
    """Accounts using ``threshold`` or more IPs within one region and window."""
    objects = parse.filter_has_keys(json_login_objects(spark, base_dir).rows,
                                    ["userName", "ipAddress"])
    logins = objects.select(
        "timestamp", J.field("fields", "userName").alias("userName"),
        J.field("fields", "region").alias("region"),
        J.field("fields", "ipAddress").alias("ipAddress"))
    logins = logins.where(F.col("userName").isNotNull() & F.col("ipAddress").isNotNull())
    sets = windows.sliding_distinct_set(logins, "timestamp", ["userName", "region"],
                                        "ipAddress", size_s, slide_s,
                                        rows=read_table(spark, base_dir, "json_login_feed").count())
    return windows.at_least(sets, "n_ips", threshold)


def declared_schema_fact(spark: SparkSession, base_dir: str,
                         rule_set: str = "login_facts") -> DataFrame:
    """Typed facts from JSON logins, fields and types declared in the rule
    table (the highest version of ``rule_set``)."""
    return declared_facts(spark, base_dir, rule_set).rows.drop("topic", "timestamp")


def declared_facts(spark: SparkSession, base_dir: str, rule_set: str = "login_facts",
                   records: DataFrame | None = None) -> parse.Parsed:
    book = RuleBook.load(spark, read_table(spark, base_dir, "rule_versions")
                         .where(F.col("rule_set") == rule_set))
    versions = book.of(rule_set)
    if not versions:
        raise ValueError(f"no rule set {rule_set!r}")
    schema = versions[-1].fact_schema
    if schema is None:
        from tripwire.rules.book import parse_schema
        schema = parse_schema(versions[-1].fact_schema_ddl)
    objects = json_login_objects(spark, base_dir, records).rows
    return parse.declared_fact(objects, schema, ["topic", "partition", "offset", "timestamp"])


def rules_sliding_logins(spark: SparkSession, base_dir: str,
                         rule_set: str = "multi_ip") -> DataFrame:
    """Stored sliding-window rules on JSON login facts.

    The active version of ``rule_set`` supplies everything: the fact schema
    the messages are typed by, and per rule the window and slide, grouping
    keys, prefilter, aggregate (seen as ``agg_value``), condition and message.
    One row per window, group and firing rule; ``group_key`` is the group's
    key values as JSON.
    """
    book = RuleBook.load(spark, read_table(spark, base_dir, "rule_versions")
                         .where(F.col("rule_set") == rule_set))
    version = book.active(rule_set)
    if version is None:
        raise ValueError(f"rule set {rule_set!r} has no valid version")
    objects = json_login_objects(spark, base_dir).rows
    facts = parse.declared_fact(objects, version.fact_schema, ["timestamp"]).rows
    return fire_sliding(facts, version.rules, "timestamp")
