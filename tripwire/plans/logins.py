"""Jobs over login reports (``login_feed``: ``<account> <ip> [<ip> ...]``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripwire.operators import parse, windows
from tripwire.operators.intervals import merge_intervals
from tripwire.operators.transforms import word_count
from tripwire.plans.inputs import login_ips, login_messages
from tripwire.sources.kafka import drop_resent, to_kafka_records, utf8
from tripwire.sources.tables import read_table


def _login_count(spark: SparkSession, base_dir: str) -> int:
    """Rows of the login table, as its files' footers tell."""
    return read_table(spark, base_dir, "login_feed").count()


def multi_ip_alert_batch(spark: SparkSession, base_dir: str, size_s: int = 600,
                         slide_s: int = 60, threshold: int = 2, chunk: str | None = None) -> DataFrame:
    """Accounts that used ``threshold`` or more distinct IPs within a sliding
    window (default 10 minutes, sliding every minute).

    IPs form a set, so replayed and re-sent copies need no deduplication and
    the job runs as one shuffle keyed by account and chunk of time, whose number
    is returned as ``chunk`` if that is given.
    """
    records = read_table(spark, base_dir, "login_feed").select("value", "timestamp")
    sets = windows.sliding_distinct_set(login_ips(records), "timestamp", ["account"], "ip",
                                        size_s, slide_s, chunk=chunk, rows=_login_count(spark, base_dir))
    return windows.at_least(sets, "n_ips", threshold)


def multi_ip_incidents(spark: SparkSession, base_dir: str, size_s: int = 600, slide_s: int = 60,
                       threshold: int = 2) -> DataFrame:
    """Bursts of multi-IP alerts: an account's alerts whose windows overlap or
    touch are one incident, with all addresses seen in it."""
    alerts = multi_ip_alert_batch(spark, base_dir, size_s, slide_s, threshold, chunk="_chunk")
    together = F.array_distinct(F.flatten(F.collect_set("ips")))
    found = merge_intervals(alerts, ["account"], "window_start", "window_end", size_s,
                            {"n_windows": F.count("*"), "ips": together},
                            {"n_windows": F.sum("n_windows"), "ips": together},
                            windows.chunk_seconds(size_s, slide_s), "_chunk")
    return found.select("account", F.col("window_start").alias("incident_start"),
                        F.col("window_end").alias("incident_end"), "n_windows",
                        F.size("ips").cast("bigint").alias("n_ips"), F.array_sort("ips").alias("ips"))


def login_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login messages without an account, which no alert can be about: null
    values and lines of nothing but spaces."""
    return parse.parse_key_list(login_messages(spark, base_dir), "text",
                                ["topic", "partition", "offset", "timestamp"]).rejects


def sliding_distinct_ips(spark: SparkSession, base_dir: str, size_s: int = 30,
                         slide_s: int = 10) -> DataFrame:
    """Each account's distinct IPs per sliding window (default 30 s every 10 s)."""
    records = read_table(spark, base_dir, "login_feed").select("value", "timestamp")
    return windows.sliding_distinct_set(login_ips(records), "timestamp", ["account"], "ip",
                                        size_s, slide_s, rows=_login_count(spark, base_dir))


def kafka_value_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login records as text, one row per message position."""
    return login_messages(spark, base_dir)


def producer_resend_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Login messages without producer re-sends (first position of each
    identical key, value and create time)."""
    return drop_resent(read_table(spark, base_dir, "login_feed"))


def parse_key_value(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """``key value`` pairs from login lines; shorter lines are rejects."""
    msgs = login_messages(spark, base_dir)
    return parse.parse_key_value(msgs, "text", ["partition", "offset"], strict).rows


def parse_key_value_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    msgs = login_messages(spark, base_dir)
    return parse.parse_key_value(msgs, "text", ["partition", "offset"]).rejects


def parse_key_list(spark: SparkSession, base_dir: str, strict: bool = False) -> DataFrame:
    """Login lines as (account, list of the tokens after it)."""
    msgs = login_messages(spark, base_dir)
    return parse.parse_key_list(msgs, "text", ["partition", "offset", "timestamp"],
                                strict=strict).rows


def tumbling_batch_counts(spark: SparkSession, base_dir: str, interval_s: int = 10) -> DataFrame:
    """Messages per fixed event-time interval (default 10 s)."""
    msgs = login_messages(spark, base_dir)
    return windows.sliding_count(msgs, "timestamp", [], interval_s, None, "n_messages")


def sliding_message_count_batch(spark: SparkSession, base_dir: str, size_s: int = 30,
                                slide_s: int = 10) -> DataFrame:
    """Identical login texts per sliding window; re-sends count again."""
    msgs = login_messages(spark, base_dir).where(F.col("text").isNotNull())
    counted = windows.sliding_count(msgs.withColumnRenamed("text", "message"), "timestamp",
                                    ["message"], size_s, slide_s, "n", _login_count(spark, base_dir))
    return counted.select("window_start", "window_end", "message", "n")


def first_two_values_batch(spark: SparkSession, base_dir: str, size_s: int = 60,
                           slide_s: int = 10, n: int = 2) -> DataFrame:
    """First ``n`` distinct values per key of ``key value`` lines and window,
    in (timestamp, partition, offset) order, comma-joined."""
    msgs = login_messages(spark, base_dir)
    pairs = parse.parse_key_value(msgs, "text", ["timestamp", "partition", "offset"]).rows
    return windows.first_distinct_values(pairs, "timestamp", ["partition", "offset"], "key",
                                         "value", size_s, slide_s, n, rows=_login_count(spark, base_dir))


def alert_records(spark: SparkSession, base_dir: str, topic: str = "alerts") -> DataFrame:
    """Multi-IP alerts as keyless Kafka records with a JSON value."""
    alerts = multi_ip_alert_batch(spark, base_dir)
    value = F.to_json(F.struct(F.unix_seconds("window_end").alias("window_end"),
                               "account", "n_ips", "ips"))
    return to_kafka_records(alerts, value, topic)


def login_word_count(spark: SparkSession, base_dir: str, interval_s: int = 5) -> DataFrame:
    """Words of login messages counted per tumbling interval of create time;
    each interval starts from zero."""
    msgs = login_messages(spark, base_dir).where(F.col("text").isNotNull())
    keyed = msgs.select(F.window("timestamp", f"{interval_s} seconds").start.alias("window_start"),
                        "text")
    return word_count(keyed, "text", ["window_start"])


def late_rows(spark: SparkSession, base_dir: str, delay_s: int = 600,
              block: int = 1_000_000) -> DataFrame:
    """Messages that arrive more than ``delay_s`` behind the newest create time
    already seen in their partition (arrival order = offset).

    The running maximum is a prefix scan per Kafka partition.  To keep it
    parallel, offsets are cut into blocks: a block's maximum is aggregated,
    prefix maxima over blocks come from a window on that small table, and
    the scan inside each block is a window over at most ``block`` rows.
    """
    msgs = login_messages(spark, base_dir).withColumn(
        "_block", F.floor(F.col("offset") / F.lit(block)))
    per_block = msgs.groupBy("topic", "partition", "_block").agg(F.max("timestamp").alias("_bmax"))
    earlier = (Window.partitionBy("topic", "partition").orderBy("_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    prefix = per_block.select("topic", "partition", "_block",
                              F.max("_bmax").over(earlier).alias("_before_block"))
    inside = (Window.partitionBy("topic", "partition", "_block").orderBy("offset")
              .rowsBetween(Window.unboundedPreceding, -1))
    scanned = msgs.withColumn("_before_in_block", F.max("timestamp").over(inside))
    joined = scanned.join(prefix, ["topic", "partition", "_block"])
    seen = F.greatest("_before_block", "_before_in_block")
    marked = joined.withColumn("max_seen", seen)
    watermark = F.col("max_seen") - F.make_interval(secs=F.lit(delay_s))
    return (marked.where(F.col("timestamp") < watermark)
            .select("topic", "partition", "offset", "timestamp", "max_seen",
                    (F.unix_micros("max_seen") - F.unix_micros("timestamp"))
                    .cast("double").__truediv__(1e6).alias("behind_seconds"),
                    F.col("text")))
