"""Stored sliding-window rules on logins, whichever feed a version asks for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.tokens import non_empty
from tripwire.operators import parse
from tripwire.plans.inputs import POS
from tripwire.rules.book import RuleBook, RuleVersion
from tripwire.rules.fire import fire_sliding_in_force
from tripwire.sources.kafka import distinct_messages, utf8
from tripwire.sources.tables import read_table

ALERTS = ("window_start timestamp, window_end timestamp, version bigint, rule_name string, account string,"
                 " region string, agg_value double, alert_message string")


def login_facts(messages: DataFrame, version: RuleVersion) -> DataFrame:
    """The facts that a version's rules see, with their ``ts``.

    ``messages`` are ``feed, ts, text``.  A schema with ``user_name`` and ``ip`` asks
    for login lines, a fact for each address (one without, if there is none); any
    other for JSON logins that have all its fields.
    """
    types = {f.name: f.dataType for f in version.fact_schema.fields}
    if {"user_name", "ip"} <= types.keys():
        lines = parse.parse_key_list(messages.where("feed = 'lines'"), "text", ["ts"]).rows
        facts = lines.select("ts", F.col("account").alias("user_name"), F.explode_outer(non_empty(F.col("ips"))).alias("ip"))
        return facts.select("ts", *[(F.col(n) if n in ("user_name", "ip") else F.lit(None)).cast(t).alias(n)
                                    for n, t in types.items()])
    objects = parse.parse_json_object(messages.where("feed = 'json'"), "text", ["ts"]).rows
    return parse.declared_fact(objects, version.fact_schema, ["ts"]).rows


def login_rule_alerts(messages: DataFrame, book: RuleBook, rule_set: str) -> DataFrame:
    """Sliding rules on logins, each window judged by the version in force at its end."""
    found = fire_sliding_in_force(lambda v: login_facts(messages, v), book, rule_set, "ts")
    if found is None:
        return messages.sparkSession.createDataFrame([], ALERTS)
    key = F.from_json("group_key", "map<string,string>")
    return found.withColumn("_key", key).select(
        "window_start", "window_end", "version", "rule_name",
        F.coalesce(F.col("_key")["user_name"], F.col("_key")["userName"]).alias("account"),
        F.col("_key")["region"].alias("region"), F.col("agg_value").cast("double").alias("agg_value"), "alert_message")


def both_feeds(lines: DataFrame, objects: DataFrame) -> DataFrame:
    """Both login feeds as ``feed, topic, partition, offset, ts, text``."""
    return reduce(DataFrame.unionByName, [records.select(F.lit(feed).alias("feed"), *POS, F.col("timestamp").alias("ts"),
                                                          utf8("value").alias("text"))
                                          for feed, records in (("lines", lines), ("json", objects))])


def login_rules_in_force(spark: SparkSession, base_dir: str, rule_set: str = "multi_ip") -> DataFrame:
    """Alerts of the stored login rules over both whole feeds."""
    feeds = [distinct_messages(read_table(spark, base_dir, t)) for t in ("login_feed", "json_login_feed")]
    return login_rule_alerts(both_feeds(*feeds), RuleBook.load(spark, read_table(spark, base_dir, "rule_versions")),
                             rule_set)
