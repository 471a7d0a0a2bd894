"""Jobs over payment events (``txn_feed``: JSON ``{"id": .., "amount": ..}``)."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripwire.operators import transforms, windows
from tripwire.plans.inputs import txn_events
from tripwire.sources.tables import read_table

EVENT_COLUMNS = ["partition", "offset", "ts", "customer_id", "total_amount"]
TIE = ["partition", "offset"]


def json_to_transaction(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment messages that are JSON objects, as typed events."""
    return txn_events(spark, base_dir).rows.select(*EVENT_COLUMNS)


def malformed_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Payment messages that cannot become events, with raw text and reason."""
    return txn_events(spark, base_dir).rejects.select("topic", "partition", "offset", "raw",
                                                      "reason")


def reduce_sum_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and summed amounts per customer."""
    events = txn_events(spark, base_dir).rows
    return transforms.count_and_sum(events, ["customer_id"], "total_amount")


def group_values_by_key(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every non-null amount of each customer, ascending, repeats kept."""
    events = txn_events(spark, base_dir).rows
    return transforms.gather_sorted(events, ["customer_id"], "total_amount", "amounts")


def render_event_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event as JSON with customerId, totalAmount and executionTime
    (epoch milliseconds); nulls are written, not dropped."""
    events = txn_events(spark, base_dir).rows
    body = F.struct(F.col("customer_id").alias("customerId"),
                    F.col("total_amount").alias("totalAmount"),
                    F.unix_millis("ts").alias("executionTime"))
    return events.select("partition", "offset",
                         F.to_json(body, {"ignoreNullFields": "false"}).alias("json"))


def trailing_txn_count_global(spark: SparkSession, base_dir: str, length_s: int = 600,
                              minimum: int = 2) -> DataFrame:
    """Per event, all events of the trailing window up to it; kept at ``minimum``."""
    events = txn_events(spark, base_dir).rows.select(*EVENT_COLUMNS)
    counted = windows.trailing_count(events, "ts", TIE, [], length_s)
    return counted.where(F.col("event_count") >= minimum) \
        .select("partition", "offset", "ts", "event_count")


def trailing_txn_count_per_customer(spark: SparkSession, base_dir: str, length_s: int = 600,
                                    minimum: int = 2) -> DataFrame:
    """Per event, the same customer's events of the trailing window up to it."""
    events = (txn_events(spark, base_dir).rows.select(*EVENT_COLUMNS)
              .where(F.col("customer_id").isNotNull()))
    counted = windows.trailing_count(events, "ts", TIE, ["customer_id"], length_s)
    return counted.where(F.col("event_count") >= minimum) \
        .select("partition", "offset", "ts", "customer_id", "event_count")


DEFAULT_AS_OF = datetime(2025, 3, 6, 12, 0, 0, tzinfo=timezone.utc)


def live_events_as_of(spark: SparkSession, base_dir: str, as_of: datetime = DEFAULT_AS_OF,
                      lifetime_s: int = 9000) -> DataFrame:
    """Events alive at ``as_of``: seen by then and younger than their lifetime.

    The time bounds are applied to the raw create time before parsing, so
    they reach the Parquet scan as pushed filters.
    """
    records = windows.alive_as_of(read_table(spark, base_dir, "txn_feed"), "timestamp",
                                  as_of, lifetime_s)
    return txn_events(spark, base_dir, records).rows.select(*EVENT_COLUMNS)
