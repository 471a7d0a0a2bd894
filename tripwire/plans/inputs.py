"""Decoded views of the raw input tables shared by several jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.functions.tokens import first_token, non_empty, rest_tokens, split_tokens
from tripwire.operators.parse import Parsed, json_to_transaction, parse_json_object
from tripwire.sources.kafka import distinct_messages, kafka_value_decode, utf8
from tripwire.sources.tables import read_table

POS = ["topic", "partition", "offset"]


def login_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """login_feed as text, one row per (topic, partition, offset)."""
    return kafka_value_decode(read_table(spark, base_dir, "login_feed"))


def login_ips(records: DataFrame, ts: str = "timestamp", keep: list[str] | None = None) -> DataFrame:
    """(ts, account, ip) per non-empty IP token of each login report.

    Works on raw Kafka records (``value`` bytes) and on streams.  Copies of
    a message repeat identical pairs, which set aggregates absorb.
    """
    keep = keep or []
    tok = records.select(*keep, ts, split_tokens(utf8("value")).alias("_tok"))
    return tok.select(*keep, ts, first_token(F.col("_tok")).alias("account"),
                      F.explode(non_empty(rest_tokens(F.col("_tok")))).alias("ip"))


def txn_events(spark: SparkSession, base_dir: str, records: DataFrame | None = None) -> Parsed:
    """Payment events from txn_feed, one per (topic, partition, offset)."""
    if records is None:
        records = read_table(spark, base_dir, "txn_feed")
    msgs = distinct_messages(records).select(*POS, "timestamp", utf8("value").alias("text"))
    return json_to_transaction(msgs, keep=POS)


def json_login_objects(spark: SparkSession, base_dir: str,
                       records: DataFrame | None = None) -> Parsed:
    """JSON login messages parsed to top-level fields, one per position."""
    if records is None:
        records = read_table(spark, base_dir, "json_login_feed")
    msgs = distinct_messages(records).select(*POS, "timestamp", utf8("value").alias("text"))
    return parse_json_object(msgs, keep=[*POS, "timestamp"])
